"""Passages that repeat across documents, found by how suffixes begin.

Only suffixes that begin at minimisers are kept: positions whose words have the smallest hash in
some window, so equal passages keep equal positions. Suffixes are grouped by a hash of the
words they begin with; groups with different documents mark the places where a repeat may lie. There
the match is extended to the left and right, to every stretch of the full length around the place,
and stretches that other documents have too are merged into passages.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

WORDS = re.compile(r"\S+")
GRAM = 5  # words that are hashed to select positions


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` words in a row.

    Doubles the span step by step, so the work does not grow with ``size`` but with its logarithm.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)

    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ b >> np.uint64(29))
        return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)

    span, hashes = 1, words
    while 2 * span <= size:
        hashes = joined(hashes[:-span], hashes[span:])
        span *= 2
    rest = size - span  # two spans that overlap cover what is left
    return joined(hashes[:len(words) - size + 1], hashes[rest:]) if rest else hashes


def minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """Positions whose ``GRAM`` words have the smallest hash of a window of so many positions."""
    hashes = rolling(words, GRAM)
    if len(hashes) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that more than one document has.

    This compares the first and last document of each group of equal values, so a large group is
    never in one task.
    """
    return (rows.groupBy(key).agg(F.min("doc").alias("a"), F.max("doc").alias("b"))
            .where("a <> b").select(key))


def passages(docs: DataFrame, key: str, text: str, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words (20 or more) that occur in other documents as well.

    Result: ``doc`` (the value of ``key``), ``start`` (first word, from 0) and ``n_words``, one row
    for each longest stretch of repeated words. Words end at white space and are compared as they
    are. Rows that share a key count as one document; null keys and texts have no passages.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "repeats")
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where(
        "doc is not null and text is not null")
    # A position is kept in the first half of every passage, and half its length follows there.
    half = least // 2
    window = half - GRAM + 1

    def hashed(t: str) -> np.ndarray:
        return np.array(list(map(xxhash.xxh3_64_intdigest, WORDS.findall(t))), np.uint64)

    @F.arrow_udf("array<struct<begins:long,at:int>>")
    def suffixes(texts: pa.Array) -> pa.Array:
        begins, ats, n = [], [], [0]
        for t in texts.to_pylist():
            words = hashed(t)
            following = rolling(words, half)
            at = minimisers(words, window)
            at = at[at < len(following)]
            begins.append(following[at])
            ats.append(at)
            n.append(n[-1] + len(at))
        return structs(n, begins, ats, "begins")

    def structs(n: list[int], hashes: list, ats: list, name: str) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(n, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*hashes, np.empty(0, np.uint64)]).astype(np.int64)),
             pa.array(np.concatenate([*ats, np.empty(0, np.int64)]).astype(np.int32))],
            names=[name, "at"]))

    @F.arrow_udf("array<struct<stretch:long,at:int>>")
    def stretches(texts: pa.Array, places: pa.Array) -> pa.Array:
        found, ats, n = [], [], [0]
        for t, places in zip(texts.to_pylist(), places.to_pylist()):
            full = rolling(hashed(t), least)
            at = np.unique(np.add.outer(np.array(places), np.arange(-half, 1)))
            at = at[(at >= 0) & (at < len(full))]
            found.append(full[at])
            ats.append(at)
            n.append(n[-1] + len(at))
        return structs(n, found, ats, "stretch")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    kept = docs.select("doc", F.explode(suffixes("text")).alias("s")).select("doc", "s.*")
    alike = save(repeated(kept, "begins"), "alike")
    places = save(kept.join(alike, "begins").groupBy("doc").agg(F.collect_set("at").alias("places")),
                  "places")
    around = save(docs.join(places.hint("merge"), "doc").select(
        "doc", F.explode(stretches("text", "places")).alias("s")).select("doc", "s.*"), "around")
    shared = around.join(repeated(around, "stretch"), "stretch").groupBy("doc").agg(
        F.array_sort(F.collect_set("at")).alias("at"))
    return shared.select("doc", F.explode(merged("at", least)).alias("p")).select("doc", "p.*")


def merged(at: str, size: int) -> Column:
    """Stretches of ``size`` words at sorted positions, merged where they touch."""

    @F.arrow_udf("array<struct<start:int,n_words:int>>")
    def merge(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows.to_pylist():
            at = np.array(row)
            first = np.flatnonzero(np.diff(at, prepend=at[0] - size - 1) > size)
            last = np.append(first[1:], len(at)) - 1
            out.append([{"start": int(at[a]), "n_words": int(at[b] - at[a]) + size}
                        for a, b in zip(first, last)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32())])))

    return merge(at)
