"""A dictionary that computes missing entries and never grows beyond a limit."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, remembered until ``limit`` entries are held.

    Entries come in two generations. When the newer one is full it becomes the older one, whose
    entries are forgotten unless they are asked for again. So a task's memory stays bounded however
    many distinct keys it meets, and frequent keys stay at hand.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 300_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.older: dict[Hashable, Any] = {}

    def __missing__(self, key: Hashable) -> Any:
        self.make_room()
        value = self[key] = self.older.pop(key) if key in self.older else self.compute(key)
        return value

    def make_room(self, n: int = 1) -> None:
        """Start a new generation if ``n`` more entries would overfill this one."""
        if 2 * (len(self) + n) > self.limit:
            self.older = dict(self)
            self.clear()

    def learn(self, keys: set, compute_all: Callable[[list], list]) -> None:
        """Hold all of ``keys`` at once, with one call for those that are new."""
        self.make_room(len(keys.difference(self)))
        missing = keys.difference(self)
        new = list(missing.difference(self.older))
        self.update((key, self.older.pop(key)) for key in missing.intersection(self.older))
        self.update(zip(new, compute_all(new)))
