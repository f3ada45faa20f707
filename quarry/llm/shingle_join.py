"""Documents linked by the Jaccard similarity of their word shingles, with no link lost.

A pair can only reach the threshold if that share of either set occurs in other documents. The
shingles are therefore counted first, in compact arrays; few documents remain. Of these, each
names its rarest shared shingles, one of which any partner must have too, and documents that meet
this way form a block.

Within a block the pairs are found with an R-tree. A set's shingles are hashed into groups, and
the counts by group are its point. Two sets share at most the sum of the smaller counts, and a
set shares with any member of a node at most the sum of the minima with the node's upper corner.
Nodes and pairs whose bound is too low are passed over; the others are verified exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import scratch_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
GROUPS = 64
NODE = 16  # members of a node of the tree
LEAF = 2048  # sets of a block that meet those of another leaf in one task
DOCS_AT_ONCE = 2000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                    0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93],
                   np.uint64)  # odd numbers that spread the hash of each word of a shingle


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles.

    A-Z are lower-cased, and words end at white space. A text with fewer than ``size`` words has
    its whole sequence as one shingle, and none if it has no words.
    """
    text = text or ""
    text = text.lower() if text.isascii() else text.translate(LOWER)
    words = np.array(list(map(xxhash.xxh3_64_intdigest, WORDS.findall(text))), np.uint64)
    if not len(words):
        return words
    n = min(size, len(words))
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        mixed += words[i:len(words) - n + 1 + i] * FACTORS[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= FACTORS[5]
    return np.unique(mixed ^ mixed >> np.uint64(29))


def set_id(found: np.ndarray) -> bytes:
    return blake2b(found.tobytes(), digest_size=16).digest()


def needed(a, b, percent: int):
    """The least number of common shingles at which sets of ``a`` and ``b`` are linked."""
    return -(-percent * (a + b) // (100 + percent))


def linked(sets: list[np.ndarray], left: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets that connect all that are connected; none is redundant.

    ``left`` tells the sides apart when two leaves meet: only pairs across it are compared, or all
    pairs if it is the same everywhere. Pairs that earlier links connect need no check.
    """
    sizes = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                       for s in sets], np.int32)
    # Nodes hold sets of like size and, among these, like counts.
    order = np.lexsort((*points.T[:4], sizes))
    nodes = [order[i:i + NODE] for i in range(0, len(order), NODE)]
    corners = np.array([points[n].max(axis=0) for n in nodes])
    smallest = np.array([sizes[n].min() for n in nodes])
    one_side = len(set(left.tolist())) == 1
    root = np.arange(len(sets))  # of each set's tree of links
    for i in range(len(sets)):
        bound = np.minimum(points[i], corners).sum(axis=1)
        near = [nodes[k] for k in np.flatnonzero(bound >= needed(sizes[i], smallest, percent))]
        if not near:
            continue
        others = np.concatenate(near)
        others = others[(others < i) if one_side else (others < i) & (left[others] != left[i])]
        others = others[root[others] != root[i]]
        bound = np.minimum(points[i], points[others]).sum(axis=1)
        most = bound >= needed(sizes[i], sizes[others], percent)
        for j in others[most][np.argsort(-bound[most], kind="stable")]:
            if root[j] != root[i] and len(np.intersect1d(
                    sets[i], sets[j], assume_unique=True)) >= needed(sizes[i], sizes[j], percent):
                root[root == root[j]] = root[i]
                yield i, int(j)


def digests(text: Column | str, size: int) -> Column:
    """``struct<n_shingles, set>`` of a text column; equal sets have equal 16-byte ids."""

    @F.arrow_udf("struct<n_shingles:long,set:binary>")
    def digested(texts: pa.Array) -> pa.Array:
        return pa.array([{"n_shingles": len(s), "set": set_id(s) if len(s) else None}
                         for s in (shingles(t, size) for t in texts.to_pylist())],
                        pa.struct([("n_shingles", pa.int64()), ("set", pa.binary())]))

    return digested(text)


_SENT = "source long, bucket int, hashes binary, docs binary, sizes binary, sets binary"


def _rare_shared(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``token``, ``set``, ``n``: of every set that can have a link, its rarest shared shingles.

    Every task packs the hashes of a few documents by bucket. A bucket counts its hashes over all
    documents and answers with those that occur twice, and the documents' rows are put together
    again from the answers. Bucket and 32 more bits identify a hash here, which decides only where
    to look: chance collisions add candidates and lose none.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, seen = TaskContext.get().partitionId() << 32, set()
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                sets = [shingles(t, size) for t in part.column(0).to_pylist()]
                ids = [set_id(s) for s in sets]
                for i, key in enumerate(ids):  # one of each set that the task meets is enough
                    if key in seen:
                        sets[i] = sets[i][:0]
                    seen.add(key)
                source += 1
                sizes = np.array([len(s) for s in sets], np.int32)
                every = np.concatenate(sets)
                bucket = (every % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                low = (every >> np.uint64(32)).astype(np.uint32)[order]
                doc = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order]
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                own = source % buckets  # also takes what the answers need
                rows = [b for b in range(buckets) if b == own or ends[b] < ends[b + 1]]
                yield pa.record_batch([
                    pa.array([source] * len(rows), pa.int64()), pa.array(rows, pa.int32()),
                    pa.array([low[ends[b]:ends[b + 1]].tobytes() for b in rows], pa.binary()),
                    pa.array([doc[ends[b]:ends[b + 1]].tobytes() for b in rows], pa.binary()),
                    pa.array([sizes.tobytes() if b == own else None for b in rows], pa.binary()),
                    pa.array([b"".join(ids) if b == own else None for b in rows], pa.binary())],
                    names=["source", "bucket", "hashes", "docs", "sizes", "sets"])

    def answer(rows: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint32) for x in rows["hashes"].to_pylist()]
        _, where, counts = np.unique(np.concatenate(hashes), return_inverse=True,
                                     return_counts=True)
        counts = counts[where].astype(np.uint32)
        out_hashes, out_docs, at = [], [], 0
        for h, docs in zip(hashes, rows["docs"].to_pylist()):
            n = counts[at:at + len(h)]
            at += len(h)
            shared = n > 1
            # How often a hash occurs goes before it, so that sorting puts rare ones first.
            out_hashes.append((n[shared].astype(np.uint64) << np.uint64(32) | h[shared]).tobytes())
            out_docs.append(np.frombuffer(docs, np.uint16)[shared].tobytes())
        return (rows.set_column(2, "hashes", pa.array(out_hashes, pa.binary()))
                .set_column(3, "docs", pa.array(out_docs, pa.binary())))

    def choose(rows: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in rows["hashes"].to_pylist()]
        bucket = np.repeat(rows["bucket"].to_numpy(), [len(h) for h in hashes]).astype(np.uint64)
        hashes = np.concatenate(hashes)
        doc = np.concatenate([np.frombuffer(x, np.uint16) for x in rows["docs"].to_pylist()])
        sizes = np.frombuffer(next(x for x in rows["sizes"].to_pylist() if x is not None), np.int32)
        ids = next(x for x in rows["sets"].to_pylist() if x is not None)
        order = np.lexsort((bucket, hashes, doc))
        starts = np.searchsorted(doc[order], np.arange(len(sizes) + 1))
        token = (bucket << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).astype(np.int64)[order]
        tokens, sets, ns = [], [], []
        for i in np.flatnonzero(np.diff(starts)):
            n, shared = int(sizes[i]), int(starts[i + 1] - starts[i])
            # A partner misses at most n - least of this set, so it has one of the first so many;
            # those that occur nowhere else come first and need not be named.
            least = -(-percent * n // 100)
            named = n - least + 1 - (n - shared)
            if named > 0:
                tokens.append(token[starts[i]:starts[i] + named])
                sets += [ids[16 * i:16 * i + 16]] * named
                ns += [n] * named
        return pa.table([pa.array(np.concatenate(tokens) if tokens else [], pa.int64()),
                         pa.array(sets, pa.binary()), pa.array(ns, pa.int64())],
                        names=["token", "set", "n"])

    return (docs.mapInArrow(send, _SENT).groupBy("bucket").applyInArrow(answer, _SENT)
            .groupBy("source").applyInArrow(choose, "token long, set binary, n long"))


def link(docs: DataFrame, key: str, text: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links.

    Two documents are linked if their sets of ``size``-word shingles (at most 8) have a Jaccard
    similarity of at least ``percent`` per cent. Result, one row for each of ``docs``: ``key``,
    ``n_shingles``, ``component``, the smallest key that can be reached by links, and ``set``, which
    equal sets share. Texts without words are linked with nothing and have no ``set``. Copies are
    found by their set and compared once.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "shingle-join")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    members = save(docs.select("key", digests("text", size).alias("d")).select("key", "d.*"), "sets")
    firsts = members.where("set is not null").groupBy("set").agg(
        F.min("key").alias("first"), F.count("*").alias("copies"))
    rare = save(_rare_shared(docs.select("text"), size, percent).distinct(), "rare")

    # Documents that name the same shingle are in one block; each is tied to the first of them.
    ties = rare.join(rare.groupBy("token").agg(F.min("set").alias("b"), F.count("*").alias("times"))
                     .where("times > 1"), "token").select(F.col("set").alias("a"), "b")
    blocks = connected_components(ties)
    # Large blocks are cut into leaves by size of the sets, and pairs of leaves are compared.
    by_size = Window.partitionBy("block").orderBy("n", "set")
    placed = save(blocks.select(F.col("node").alias("set"), F.col("component").alias("block"))
                  .join(rare.select("set", "n").distinct(), "set")
                  .withColumn("leaf", F.floor((F.row_number().over(by_size) - 1) / LEAF)), "blocks")
    leaves = placed.groupBy("block", "leaf").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    meets = leaves.alias("x").join(leaves.alias("y"), "block").where(
        f"x.leaf <= y.leaf and 100 * x.high >= {percent} * y.low").select(
            "block", F.col("x.leaf").alias("i"), F.col("y.leaf").alias("j"))
    meets = meets.select("block", "i", "j", F.explode(F.array_distinct(F.array("i", "j")))
                         .alias("leaf"))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t, size).tobytes() for t in texts.to_pylist()],
                        pa.binary())

    wanted = save(firsts.join(placed.select("set"), "set").select(
        F.col("first").alias("_key"), F.col("set").alias("_set")), "wanted")
    # The list grows with the corpus, so it is joined by sorting whatever its size. A key that two
    # documents share brings the other's text as well, which the join by set leaves out.
    contents = (docs.join(wanted.hint("merge"), F.col("key").eqNullSafe(F.col("_key")), "left_semi")
                .select(digests("text", size)["set"].alias("_set"), packed("text").alias("shingles"))
                .join(wanted.select("_set").distinct(), "_set")
                .dropDuplicates(["_set"]).select(F.col("_set").alias("set"), "shingles"))

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["set"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        found = list(linked(sets, rows["leaf"].to_numpy(), percent))
        return pa.table([pa.array([ids[i] for i, _ in found], pa.binary()),
                         pa.array([ids[j] for _, j in found], pa.binary())], names=["a", "b"])

    links = (placed.join(contents, "set").join(meets, ["block", "leaf"])
             .select("block", "i", "j", "leaf", "set", "shingles")
             .groupBy("block", "i", "j").applyInArrow(compare, "a binary, b binary"))
    groups = connected_components(links).select(F.col("node").alias("set"), "component")
    groups = save(groups.join(firsts, "set").withColumn(
        "least", F.min("first").over(Window.partitionBy("component"))).select("set", "least"),
        "groups")
    alone = firsts.where("copies > 1").select("set", "first")
    return (members.join(groups, "set", "left").join(alone, "set", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.coalesce("least", "first", "key").alias("component"), "set"))
