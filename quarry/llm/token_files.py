"""Token ids in length-delimited binary files with an offset index.

A file holds one record for each sequence::

    length of the data       uint64
    masked CRC-32 of that    uint32
    data                     ids of ``width`` bytes each
    masked CRC-32 of that    uint32

all little-endian. A mask (rotate by 15 bits, add a constant) keeps checksums of data that itself
holds checksums from cancelling out. Beside each file lies an index in Parquet with each record's
key, offset and number of ids, so that a training job can read records in any order. A manifest
lists the files that count; files left by a task that was lost are not in it.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.memo import Memo

MASK = 0xA282EAD8
INDEX = pa.schema([("key", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "part int, path string, width int, n_records long, n_tokens long"
RECORDS = "key long, start long, n_tokens long, data binary"
TEXTS_AT_ONCE = 256  # whose words are held as Python strings


def masked(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data,
                     struct.pack("<I", masked(data))))


def unframe(buffer: memoryview, offset: int) -> bytes:
    """The data of the record at ``offset``; a wrong checksum raises ValueError."""
    length = bytes(buffer[offset:offset + 8])
    size, crc = struct.unpack("<QI", buffer[offset:offset + 12])
    if masked(length) != crc:
        raise ValueError(f"damaged record length at byte {offset}")
    data = bytes(buffer[offset + 12:offset + 12 + size])
    if len(data) != size or masked(data) != struct.unpack(
            "<I", buffer[offset + 12 + size:offset + 16 + size])[0]:
        raise ValueError(f"damaged record at byte {offset}")
    return data


class WordTokenizer:
    """Encodes texts with a tokenizers file that never joins across white space.

    Words are encoded once and remembered, which takes a fraction of encoding whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = Memo(lambda word: self._encode([word])[0])

    def _encode(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in
                self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [(t or "").replace("\n", " ").split(" ") for t in texts[at:at + TEXTS_AT_ONCE]]
            # One call for all new words: calls cost more than short words do.
            self.words.learn({w for text in split for w in text}, self._encode)
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encoder(tokenizer_file: str, end_id: int) -> Callable[[list[str | None]], Iterator[bytes]]:
    """Gives the ids of whole texts, each ended by ``end_id``, as 32-bit little-endian integers.

    A null text counts as empty. The tokenizer must split at white space and drop it.
    """
    end = struct.pack("<I", end_id)
    return lambda texts: (ids + end for ids in load(tokenizer_file).encode(texts))


def write(docs: DataFrame, key: str, text: str, encode: Callable[[list], Iterable[bytes]],
          folder: str, width: int = 4, partitions: int | None = None) -> DataFrame:
    """Write one record a row, in the order of ``key``, and return the manifest.

    ``encode`` turns values of ``text`` into ids as :func:`encoder` does. It runs in the task that
    writes, so a task needs one Python process. Rows that share a key go by ``text``. Rows are split into ranges of the key, one file each, so files follow one another in
    key order. ``folder`` must be storage that all executors share. ``width`` of 2 halves the
    files of a vocabulary below 65,536. Null keys come first; an empty table gives no files.
    """
    spark = docs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        fs, base = FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        at = records = tokens = 0
        out = index = None
        for batch in batches:
            if batch.num_rows and out is None:
                fs.create_dir(base, recursive=True)
                out = fs.open_output_stream(f"{base}/{name}.records")
                index = pq.ParquetWriter(f"{base}/{name}.index", INDEX, filesystem=fs)
            offsets, counts = [], []
            for data in encode(batch.column(1).to_pylist()):
                if width < 4:
                    values = np.frombuffer(data, "<u4")
                    if values.max(initial=0) >= 256 ** width:
                        raise ValueError(f"an id does not fit into {width} bytes")
                    data = values.astype(f"<u{width}").tobytes()
                offsets.append(at)
                counts.append(len(data) // width)
                at += out.write(frame(data))
            if batch.num_rows:
                records += len(counts)
                tokens += sum(counts)
                index.write_batch(pa.record_batch(
                    [batch.column(0), pa.array(offsets, pa.int64()), pa.array(counts, pa.int64())],
                    schema=INDEX))
        if out is not None:
            out.close()
            index.close()
            yield pa.RecordBatch.from_pylist([{
                "part": task.partitionId(), "path": f"{folder}/{name}", "width": width,
                "n_records": records, "n_tokens": tokens}], schema=pa.schema([
                    ("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()),
                    ("n_records", pa.int64()), ("n_tokens", pa.int64())]))

    (docs.repartitionByRange(n, F.col(key)).sortWithinPartitions(key, text)
     .select(F.col(key).cast("long"), text).mapInArrow(save, MANIFEST)
     .write.parquet(f"{folder}/manifest"))
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read(files: DataFrame) -> DataFrame:
    """All records of a manifest: key, ids before it in all files, its number of ids, its ids.

    Ids come as a binary of 32-bit little-endian integers. Checksums are verified. A task holds
    one mapped or buffered file at a time.
    """
    # One row a file: the running total is over the manifest alone.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def load_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            fs, base = FileSystem.from_uri(row["path"])
            start, kind = row["start"], f"<u{row['width']}"
            with fs.open_input_file(f"{base}.records") as f, \
                    fs.open_input_file(f"{base}.index") as g:
                for part in pq.ParquetFile(g).iter_batches(1024):
                    offsets, counts = part.column(1).to_pylist(), part.column(2).to_numpy()
                    f.seek(offsets[0])
                    size = offsets[-1] - offsets[0] + int(counts[-1]) * row["width"] + 16
                    buffer = memoryview(f.read(size))
                    data = [np.frombuffer(unframe(buffer, o - offsets[0]), kind)
                            .astype("<u4").tobytes() for o in offsets]
                    starts = start + np.cumsum(counts) - counts
                    start += int(counts.sum())
                    yield pa.record_batch([part.column(0), pa.array(starts), part.column(2),
                                           pa.array(data, pa.binary())],
                                          names=["key", "start", "n_tokens", "data"])

    return starts.repartition(n).mapInArrow(load_files, RECORDS)
