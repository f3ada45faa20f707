"""Phrases whose words stand together more often than chance would have it.

Texts are parsed into chunks first. A chunk begins wherever the hash of the next few words says so,
and runs on a little beyond the beginning of the next one, so equal passages give equal chunks
wherever they stand. The distinct chunks with their frequencies make a dictionary, and phrases are
counted inside it: each chunk counts as often as it occurs, and a phrase in the overlap of two
chunks belongs to the one in which it begins.

Phrases grow word by word. A phrase is counted only if the phrases one word shorter inside it are
frequent, which a bitmap of fixed size tells; false hits in it cost work but change no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.token_alignment import runs
from quarry.operators.sizing import broadcast_if_small

LONGEST = 5  # words of a phrase
CHUNK = 32  # words from one beginning of a chunk to the next, on average
SLOTS = 1 << 27  # bits of the map of frequent phrases: 16 MB
GATHERED = 2_000_000  # bytes of chunks whose phrases are counted together

# Stops end a phrase. They, and END between texts, never occur inside words.
STOPS, STOP, END = b".,;:!?\n\v\f\r", b".", b";"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + STOPS, bytes(range(97, 123)) + STOP * len(STOPS))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def rolling_hash(words: np.ndarray, size: int, seed: np.ndarray | int = 0) -> np.ndarray:
    """For each place, a hash of the ``size`` word hashes that begin there (0 past the end)."""
    n = len(words)
    padded = np.append(words, np.zeros(size, np.uint64))
    out = np.zeros(n, np.uint64) + np.asarray(seed, np.uint64)
    for i in range(size):
        out = (out ^ padded[i:i + n]) * FACTOR
        out ^= out >> np.uint64(29)
    return out


def word_ids(words: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word's number, the distinct words and their hashes."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary
    hashes = np.fromiter((crc32(w) for w in distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))
    return encoded.indices.to_numpy(), distinct, hashes


def chunks(texts: list[str]) -> pa.RecordBatch:
    """The chunks of some texts: ``chunk``, ``own`` (places in which a phrase of it may begin) and
    ``words`` (how many of these are words, not stops)."""
    blob = (b" " + END + b" ").join([t.encode().translate(PLAIN).replace(STOP, b" . ") for t in texts])
    split = pc.ascii_split_whitespace(pa.array([blob + b" " + END]).cast(pa.string())).values
    ids, distinct, hashes = word_ids(split.filter(pc.not_equal(split, "")))
    marks = {m: pc.index(distinct, pa.scalar(m.decode())).as_py() for m in (STOP, END)}
    ends = np.flatnonzero(ids == marks[END])
    begins = np.append(0, ends[:-1] + 1)
    begins, ends = begins[begins < ends], ends[begins < ends]
    chosen = rolling_hash(hashes[ids], LONGEST - 1) >> np.uint64(32)
    starts = np.union1d(np.flatnonzero(chosen % np.uint64(CHUNK) == 0), begins)
    starts = starts[ids[starts] != marks[END]]
    end = ends[np.searchsorted(ends, starts)]  # of the text that a chunk is in
    following = np.minimum(np.append(starts[1:], len(ids)), end)
    sizes = np.minimum(following + LONGEST - 1, end) - starts
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    lists = pa.ListArray.from_arrays(offsets, distinct.take(pa.array(ids[runs(starts, sizes)])))
    spoken = np.append(0, np.cumsum(ids != marks[STOP]))
    return pa.RecordBatch.from_arrays(
        [pc.binary_join(lists, " "), pa.array((following - starts).astype(np.int32)),
         pa.array((spoken[following] - spoken[starts]).astype(np.int32))], ["chunk", "own", "words"])


def parse(df: DataFrame, text: str, group: str) -> DataFrame:
    """The dictionary of chunks: ``grp``, ``chunk``, ``own``, ``words`` and ``times``."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grp in pc.unique(batch["grp"]):
                texts = batch["text"].filter(pc.equal(batch["grp"], grp)).to_pylist()
                found = chunks(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(grp, len(found)), *found.columns], ["grp", *found.schema.names])

    return (df.select(F.col(group).alias("grp"), F.col(text).alias("text")).where("text is not null")
            .mapInArrow(parsed, "grp string, chunk string, own int, words int")
            .groupBy("grp", "chunk", "own", "words").agg(F.count("*").alias("times")))


def phrases(batch: pa.Table, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """Phrases of ``size`` words in some chunks: ``grp``, ``phrase`` and ``n``.

    ``frequent`` is the map of phrases one word shorter.
    """
    batch = batch.combine_chunks()
    lists = pc.ascii_split_whitespace(batch["chunk"].chunk(0))
    lengths = np.diff(lists.offsets.to_numpy())
    ids, distinct, hashes = word_ids(lists.flatten())
    starts = np.cumsum(lengths) - lengths
    own = np.minimum(batch["own"].to_numpy(), np.maximum(lengths - size + 1, 0))
    at = runs(starts, own)
    stop = pc.index(distinct, pa.scalar(STOP.decode())).as_py()
    stops = np.append(0, np.cumsum(ids == stop))
    grp = batch["grp"].chunk(0).dictionary_encode()
    chunk = np.repeat(np.arange(len(own)), own)
    keep = stops[at + size] == stops[at]
    if frequent is not None:
        seed = np.repeat(group_seeds(batch["grp"].chunk(0)), lengths)
        shorter = slots(rolling_hash(hashes[ids], size - 1, seed))
        known = frequent[shorter >> 3] >> (shorter & 7) & 1
        keep &= (known[at] & known[at + 1]).astype(bool)
    at, chunk = at[keep], chunk[keep]
    # Equal phrases get equal numbers: of the group at first, then with one word more each time.
    number = grp.indices.to_numpy()[chunk].astype(np.int64)
    for i in range(size):
        _, first, number = np.unique(number * len(distinct) + ids[at + i], return_index=True,
                                     return_inverse=True)
    n = np.zeros(len(first) if len(at) else 0, np.int64)
    np.add.at(n, number, batch["times"].to_numpy()[chunk])
    where = at[first] if len(at) else at
    spelled = [distinct.take(pa.array(ids[where + i])) for i in range(size)]
    return pa.RecordBatch.from_arrays(
        [grp.dictionary.take(pa.array(grp.indices.to_numpy()[chunk[first]] if len(at) else chunk)),
         pc.binary_join_element_wise(*spelled, " "), pa.array(n)], ["grp", "phrase", "n"])


def group_seeds(groups: pa.Array) -> np.ndarray:
    encoded = groups.dictionary_encode()
    seeds = np.fromiter((crc32(g.encode()) for g in encoded.dictionary.to_pylist()), np.uint64)
    return seeds[encoded.indices.to_numpy()]


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) % SLOTS


def count_phrases(dictionary: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= GATHERED:
                yield phrases(pa.Table.from_batches(held), size, frequent)
                held = []
        if sum(map(len, held)):
            yield phrases(pa.Table.from_batches(held), size, frequent)

    return (dictionary.select("grp", "chunk", "own", "times")
            .mapInArrow(counted, "grp string, phrase string, n long")
            .groupBy("grp", "phrase").agg(F.sum("n").alias("n")))


def bitmap(counts: DataFrame, size: int) -> np.ndarray:
    """The slots of some phrases as bits. The size is fixed, so they may pass through the driver."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, _, hashes = word_ids(pc.split_pattern(batch["phrase"], " ").flatten())
            seeds = np.repeat(group_seeds(batch["grp"]), size)
            slot = slots(rolling_hash(hashes[ids], size, seeds)[::size])
            yield pa.RecordBatch.from_arrays([pa.array(slot)], ["slot"])

    number = F.col("slot") + 1  # Spark's bitmaps count from 1
    rows = (counts.select("grp", "phrase").mapInArrow(hashed, "slot long").groupBy(F.bitmap_bucket_number(number).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect())
    bits = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for part, data in rows:
        bits[part - 1] = np.frombuffer(data, np.uint8)
    return bits.ravel()


def frequent_phrases(dictionary: DataFrame, least: int, folder: str) -> DataFrame:
    """All phrases of up to LONGEST words that occur ``least`` times: ``grp``, ``phrase``, ``n``, ``size``.

    Counts of each length are written below ``folder``.
    """
    spark = dictionary.sparkSession
    known = None
    for size in range(1, LONGEST + 1):
        path = f"{folder}/size={size}"
        count_phrases(dictionary, size, known).where(F.col("n") >= least).write.parquet(path)
        if size < LONGEST:
            known = bitmap(spark.read.parquet(path), size)
    return spark.read.parquet(folder).select("grp", "phrase", "n", "size")


def collocations(df: DataFrame, text: str, group: str, folder: str, least: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each group of texts, by how firmly they hold together.

    Texts are read in lower case (A-Z only). Words are parted by spaces and tabs, and no phrase goes
    across one of ``.,;:!?`` or a line end. A phrase with ``a`` occurrences, at least ``least``, is
    cut in two where that gives the lowest score ``1000 * a * n / (l * r)``, rounded down, of equal
    ones at the first place: ``l`` and ``r`` count the parts and ``n`` all words of the group. Phrases
    that occur only inside one longer phrase are left out. Result: ``grp``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n``, ``score``; ties go to the greater ``a``, then in order of bytes.

    Null texts hold no words, a null group is a group of its own called ``und``. ``folder`` is a new
    one on shared storage for the dictionary and the counts.
    """
    spark = df.sparkSession
    grouped = df.select(F.col(text).alias("text"), F.coalesce(group, F.lit("und")).alias("grp"))
    parse(grouped, "text", "grp").write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    counts = frequent_phrases(dictionary, least, f"{folder}/counts")
    totals = dictionary.groupBy("grp").agg(F.sum(F.col("words") * F.col("times")).alias("total"))

    found = counts.where("size > 1").select("grp", "phrase", F.col("n").alias("a"),
                                            F.split("phrase", " ").alias("w"))

    def part(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    # A phrase inside a longer one is also inside one that is one word longer and no rarer.
    size = F.size("w")
    inner = (found.where(size > 2).select("grp", F.col("a").alias("outer"), F.explode(F.array(
        part(1, size - 1), part(2, size - 1))).alias("phrase"))
        .groupBy("grp", "phrase").agg(F.max("outer").alias("outer")))
    alone = found.join(inner, ["grp", "phrase"], "left").where("outer is null or outer < a")
    cuts = alone.select("grp", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "w").select(
        "grp", "phrase", "a", "k", part(1, F.col("k")).alias("first"),
        part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("grp", F.col("phrase").alias(side), F.col("n").alias(name)),
                         ["grp", side])
    # Products need more than 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(18, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    order = F.desc("score"), F.desc("a"), "phrase"
    # A group's best phrases are among the best of its shares, so no task sorts a whole group.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = Window.partitionBy("grp", F.pmod(F.hash("phrase"), F.lit(shares))).orderBy(*order)
    return (cuts.join(broadcast_if_small(totals, 10_000), "grp")
            .withColumn("score", score)
            .groupBy("grp", "phrase", "a", F.col("total").alias("n"))
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("grp", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top)
            .select("grp", "rank", "phrase", "a", "l", "r", "n", "score"))
