"""Byte-level BPE encoding and decoding with a tokenization automaton.

The merge list is compiled into a deterministic automaton whose arcs are labelled with tokens.
It starts as one state that accepts every sequence of single bytes. Each merge ``(left, right)``
then adds its gadget, in merge order: the state reached by ``left`` loses its arc ``right``, and
wherever ``left`` then ``right`` could be read, an arc labelled with the joined token now leads to
where ``right`` led. What remains are exactly the tokenizations BPE produces, so a word has one
path through the automaton, and that path is its encoding. States differ only in the arcs they
have lost, so the tables keep the lost arcs instead of copying states.

A text is first cut into words by the tokenizer's own split rule; merges never cross words.
Decoding emits the labels of the arcs that the ids name.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.memo import Memo

# The split rule of byte-level BPE tokenizers.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A run of white space with what follows it. No word of the split rule crosses from one such
# piece into the next, so a piece can be encoded, and remembered, by itself. Python's \s has four
# control characters (1C to 1F) that Unicode's white space lacks.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
TEXTS_AT_ONCE = 256  # whose ids and texts are held together


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, to that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the letters from
    U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """The automaton of a merge list over ``labels``, the byte string of each token id."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        """``merges`` holds (left id, right id, joined id) in merge order."""
        self.lost: dict[int, dict[int, int]] = {}  # left -> right -> when the arc was lost
        # The parts whose arcs decide over a token's own: those it starts with (as a label) and
        # those it ends with (as a state), each with the time until which they were joined.
        self.starts = {i: [(i, len(merges))] for i in labels}
        self.ends = {i: [(self.lost.setdefault(i, {}), len(merges))] for i in labels}
        made = set()
        dead = set()
        for when, (left, right, joined) in enumerate(merges):
            if joined in made:
                raise ValueError(f"two merges make {labels[joined]!r}")
            # Without a path that reads left then right, the gadget has no arc to add.
            if left in dead or right in dead or not self._follows(left, right):
                dead.add(joined)
            self.lost[left][right] = when
            made.add(joined)
            # The joined arc stood or fell with its left part's arc up to now, this loss included;
            # the state it leads to shared the losses of its right part's state before now.
            self.starts[joined] += [(part, min(until, when)) for part, until in self.starts[left]]
            self.ends[joined] += [(lost, min(before, when)) for lost, before in self.ends[right]]
        self.ids = {label: i for i, label in labels.items()
                    if i not in dead and (i in made or len(label) == 1)}
        # The longest label that begins with each three bytes; others have two bytes at most.
        self.reach: dict[bytes, int] = {}
        for label in self.ids:
            if len(label) > 2:
                self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 0))
        self._arcs = Memo(lambda pair: self._follows(pair >> 32, pair & 0xFFFFFFFF))

    def _follows(self, state: int, token: int) -> bool:
        """Whether the state that ``state``'s arcs lead to has an arc ``token``."""
        for lost, before in self.ends[state]:
            if lost:
                for part, until in self.starts[token]:
                    when = lost.get(part)
                    if when is not None and when < before and when <= until:
                        return False
        return True

    def encode(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``.

        Longer arcs are tried first. The state at a position is the same on every path, so a
        position that led nowhere is never entered again and the walk stays linear.
        """
        ids, reach, arcs, n = self.ids, self.reach, self._arcs, len(word)
        if word in ids:
            return [ids[word]]
        path: list[int] = []
        ends: list[int] = []
        closed: set[int] = set()
        at, state = 0, -1
        while at < n:
            for end in range(min(n, at + reach.get(word[at:at + 3], 2)), at, -1):
                label = word[at:end]
                if label in ids and end not in closed and (
                        state < 0 or arcs[state << 32 | ids[label]]):
                    state = ids[label]
                    path.append(state)
                    ends.append(end)
                    at = end
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word[:40]!r}")
                closed.add(ends.pop())
                path.pop()
                at, state = (ends[-1], path[-1]) if path else (0, -1)
        return path


class ByteTokenizer:
    """Encodes and decodes texts as a byte-level BPE tokenizer file defines it."""

    def __init__(self, spec: dict):
        model = spec["model"]
        letters = byte_letters()
        vocab = model["vocab"]
        labels = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = MergeAutomaton(labels, [(vocab[a], vocab[b], vocab[a + b])
                                                 for a, b in merges])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(
            re.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
        labels |= {i: s.encode() for s, i in self.special.items()}
        self.labels = [labels.get(i, b"") for i in range(max(labels) + 1)]
        self._pieces = Memo(lambda piece: array("i", chain.from_iterable(
            [self.automaton.encode(w.encode()) for w in WORDS.findall(piece)])).tobytes(), 200_000)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers; special strings in it become their ids."""
        if not any(s in text for s in self.special):
            return b"".join(map(self._pieces.__getitem__, PIECES.findall(text)))
        return b"".join(
            np.int32(self.special[part]).tobytes() if part in self.special
            else b"".join(map(self._pieces.__getitem__, PIECES.findall(part)))
            for part in self._special_split.split(text))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, rows: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; a null list gives an empty text."""
        ids, ends = rows.values.to_numpy(), rows.offsets.to_pylist()
        return pa.array([self.decode(ids[at:end].tolist()) if known else ""
                         for at, end, known in zip(ends, ends[1:], rows.is_valid().to_pylist())],
                        pa.string())


@lru_cache(maxsize=2)
def load(path: str) -> ByteTokenizer:
    """The tokenizer of a file; a worker process compiles it once."""
    with open(path, encoding="utf-8") as f:
        tokenizer = ByteTokenizer(json.load(f))
    gc.collect()  # what earlier tasks left behind would be frozen with the tables and never freed
    gc.freeze()  # the tables stay, so the garbage collector need not visit them again and again
    return tokenizer


def int_lists(encoded: list[bytes]) -> pa.Array:
    """One list of 32-bit integers per item, without a Python object per integer."""
    ends = np.cumsum([0] + [len(x) // 4 for x in encoded], dtype=np.int64)
    if ends[-1] >= 2**31:
        raise ValueError("a batch holds over 2^31 ids; lower spark.sql.execution.arrow."
                         "maxRecordsPerBatch")
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                    pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """The token ids of a text column as ``array<int>``; a null text counts as empty.

    Whole texts are encoded whatever their length. Texts are independent, so there is no
    shuffle, and repeated rows give repeated results. ``tokenizer_file`` is a path that every
    executor can open.
    """
    path = os.fspath(tokenizer_file)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        tokenizer = load(path)
        return int_lists([tokenizer.encode(t or "") for t in texts.to_pylist()])

    return encoded(text)


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """The text that an ``array<int>`` column of token ids spells; null ids give an empty text.

    Ids that end within a character give U+FFFD there.
    """
    path = os.fspath(tokenizer_file)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return load(path).decode_all(ids)

    # The coalesce also keeps Spark from encoding again when ids come from encode().
    return decoded(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column | str, tokenizer_file: str) -> Column:
    """What :func:`encode` gives, and what :func:`decode` makes of it, as ``struct<ids,text>``.

    Both run in one Python process per task, which halves the memory of two steps. Results leave it in
    small parts, so it never holds those of a whole batch.
    """
    path = os.fspath(tokenizer_file)

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load(path)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids = int_lists([tokenizer.encode(t or "") for t in texts[at:at + TEXTS_AT_ONCE].to_pylist()])
                yield pa.StructArray.from_arrays([ids, tokenizer.decode_all(ids)], ["ids", "text"])

    return both(text)
