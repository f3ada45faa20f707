"""Round-by-round state for iterative jobs, kept as Parquet under a shared folder.

A job saves each finished round as ``<base>/<part>/round=<n>`` and then
commits ``n`` by creating the marker ``<base>/_progress/round=<n>``. A restarted
job takes the highest committed round and continues from its saved state.
Because the marker is created only after the round's data is complete, a
crash mid-round leaves the previous round as the resume point. Reading the
saved round back also cuts the lineage of the loop, so plans stay small
however many rounds run.

Markers go through the Hadoop FileSystem of the session (no Spark job per
round). Where the JVM is not reachable (a remote client session), the
progress is kept as a small Parquet table instead.
"""

from __future__ import annotations

import json
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.text import latest_versions

_MARK = re.compile(r"round=(\d+)$")


class RoundStore:
    def __init__(self, spark: SparkSession, base: str, fresh: bool = False):
        """``fresh`` marks a folder this run has just named, so there is nothing to resume."""
        self.spark = spark
        self.base = base.rstrip("/")
        self._fresh = fresh
        self._fs = _filesystem(spark, self.base)

    def round_path(self, n: int, part: str = "state") -> str:
        return f"{self.base}/{part}/round={n:05d}"

    def bind(self, job: dict) -> None:
        """Tie the store to a job's parameters; ValueError if it holds another job's rounds."""
        job = json.loads(json.dumps(job))
        if not self._fresh and self.last_round() is not None:
            try:
                saved = self.load_rows(0, "job")[0]
            except Exception as e:
                raise ValueError(f"{self.base} holds rounds of an unknown job") from e
            if saved != job:
                raise ValueError(f"{self.base} holds rounds of a job with other parameters")
            return
        self.save_rows(0, [job], "job")

    def last_round(self) -> int | None:
        if self._fresh:
            return None
        if self._fs is not None:
            fs, path_cls = self._fs
            marks = path_cls(f"{self.base}/_progress")
            if not fs.exists(marks):
                return None
            found = [int(m.group(1)) for s in fs.listStatus(marks)
                     if (m := _MARK.search(s.getPath().getName()))]
            return max(found) if found else None
        try:
            row = self.spark.read.parquet(f"{self.base}/_progress").agg(F.max("round")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if row is None or row[0] is None else int(row[0])

    def save(self, n: int, df: DataFrame, part: str = "state") -> DataFrame:
        df.write.mode("overwrite").parquet(self.round_path(n, part))
        return self.load(n, part)

    def commit(self, n: int) -> None:
        self._fresh = False
        if self._fs is not None:
            fs, path_cls = self._fs
            fs.create(path_cls(f"{self.base}/_progress/round={n:05d}"), True).close()
            return
        schema = T.StructType([T.StructField("round", T.IntegerType(), False)])
        (self.spark.createDataFrame([(n,)], schema)
         .write.mode("append").parquet(f"{self.base}/_progress"))

    def load(self, n: int, part: str = "state") -> DataFrame:
        return self.spark.read.parquet(self.round_path(n, part))

    def save_rows(self, n: int, rows: list[dict], part: str = "state") -> None:
        """Save a model-sized result (a few rows built on the driver) as JSON lines.

        Written straight through the Hadoop FileSystem, so saving a round's
        centres or model costs no Spark job.
        """
        path = self.round_path(n, part) + ".json"
        data = "".join(json.dumps(r) + "\n" for r in rows).encode("utf-8")
        if self._fs is not None:
            fs, path_cls = self._fs
            out = fs.create(path_cls(path), True)
            out.write(bytearray(data))
            out.close()
            return
        (self.spark.createDataFrame([(data.decode("utf-8"),)], "value string")
         .coalesce(1).write.mode("overwrite").text(path))

    def load_rows(self, n: int, part: str = "state") -> list[dict]:
        path = self.round_path(n, part) + ".json"
        if self._fs is not None:
            fs, path_cls = self._fs
            stream = fs.open(path_cls(path))
            try:
                text = bytes(stream.readAllBytes()).decode("utf-8")
            finally:
                stream.close()
        else:
            text = "\n".join(r[0] for r in self.spark.read.text(path).collect())
        return [json.loads(line) for line in text.splitlines() if line.strip()]


def fingerprint(rows: DataFrame) -> list[str]:
    """Number and summed hashes of the rows: equal for equal tables in any order."""
    each = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)")
    return [str(v) for v in rows.agg(F.count(F.lit(1)), F.sum(each)).first()]


def _filesystem(spark: SparkSession, base: str):
    """(Hadoop FileSystem for ``base``, Path class), or None without a local JVM."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return None
    path_cls = jvm.org.apache.hadoop.fs.Path
    return path_cls(base).getFileSystem(conf), path_cls


def upsert_latest(store: RoundStore, updates: DataFrame, key: str, order_cols: list[str],
                  value_cols: list[str]) -> DataFrame:
    """Merge ``updates`` into a keyed table that keeps, per key, the row with the greatest order.

    The table lives in ``store`` as numbered snapshots; an upsert reads the
    last committed snapshot, merges, writes the next one and commits it, so a
    crash leaves the previous snapshot intact. The merge depends only on the
    rows, not on their arrival order, so merging the same rows again changes
    nothing. Each upsert rewrites the table; a table format with MERGE INTO
    would rewrite only the touched files.
    """
    last = store.last_round()
    rows = updates.select(key, *value_cols)
    if last is not None:
        rows = store.load(last).select(key, *value_cols).unionByName(rows)
    merged = latest_versions(rows, key, order_cols, value_cols)
    n = 1 if last is None else last + 1
    out = store.save(n, merged)
    store.commit(n)
    return out
