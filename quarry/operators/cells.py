"""Cells of nearby vectors: space cut in two again and again, each time at the middle of the widest axis."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SAMPLE_ROWS = 65_536  # rows that decide where cells are cut
MAX_CUTS = 12  # cuts from the whole space down to a cell: at most 4096 cells


def cuts(sample: np.ndarray, depth: int) -> tuple[list[int], list[float]]:
    """Axis and place of every cut of a complete binary tree; the halves of cut i are 2i + 1 and 2i + 2."""
    axes, places, members = [], [], [sample]
    for node in range(2 ** depth - 1):
        x = members[node]
        axis = int(np.argmax(np.ptp(x, axis=0))) if len(x) else 0
        along = x[:, axis]
        place = float(np.median(along)) if len(x) else 0.0
        if len(x) and place == along.min() and place < along.max():
            place = float(along[along > place].min())
        axes.append(axis)
        places.append(place)
        members += [x[along < place], x[along >= place]]
    return axes, places


def sampled_cuts(finite: DataFrame, n: int, width: int, per_cell: int) -> tuple[list[int], list[float], int]:
    """Cuts and depth for cells of about ``per_cell`` of the ``n`` vectors in ``features``, from a bounded sample."""
    depth = min(MAX_CUTS, max(0, int(np.ceil(np.log2(max(n, 1) / per_cell)))))
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    sample = finite.sample(share, seed=1).limit(2 * SAMPLE_ROWS).select("features").collect() if depth else []
    return *cuts(np.array([r[0] for r in sample], dtype=float).reshape(-1, width), depth), depth


def regions(axes: list[int], places: list[float], depth: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of every cell; outer cells reach to infinity."""
    low, high = np.full((1, width), -np.inf), np.full((1, width), np.inf)
    for level in range(depth):
        at = np.arange(2 ** level)
        first = 2 ** level - 1
        axis, place = np.array(axes[first:first + len(at)]), np.array(places[first:first + len(at)])
        low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
        high[2 * at, axis] = place
        low[2 * at + 1, axis] = place
    return low, high


def matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as the rows of a matrix."""
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def gaps(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of every row of ``x`` to every box, never more than to a point inside it."""
    total = np.zeros((len(x), len(low)))
    for along, lo, hi in zip(x.T, low.T, high.T):
        side = np.maximum(np.maximum(lo - along[:, None], along[:, None] - hi), 0.0)
        side *= side
        total += side
    return np.sqrt(total, out=total)
