"""Stream sources and an idempotent micro-batch sink.

The sink writes each micro-batch to its own folder ``<table>/batch=<id>``,
overwriting it, so a batch replayed after a restart replaces its earlier
attempt instead of adding to it. Together with the query's checkpoint
(offsets and aggregation state), the table therefore holds every batch
exactly once. Readers merge on read: for each key they keep the row of the
latest batch, which is what an update-mode aggregation wants.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def exact_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single Parquet file can feed a file stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob), oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class BatchTable:
    """A Parquet table written one micro-batch per folder, read back merged by key."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def run(self, stream: DataFrame, checkpoint: str, output_mode: str = "update",
            available_now: bool = True) -> StreamingQuery:
        """Start ``stream`` into this table; with ``available_now`` it stops when caught up."""
        w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(self.write_batch))
        w = w.trigger(availableNow=True) if available_now else w
        return w.start()

    def read_all(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as e:
            # Only a table without files yet is empty; other errors must not restart its state.
            if schema is None or e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            fields = schema.fields + [T.StructField("batch", T.IntegerType())]
            return spark.createDataFrame([], T.StructType(fields))

    def read_latest(self, spark: SparkSession, keys: list[str],
                    schema: T.StructType | None = None) -> DataFrame:
        """Per key, the row written by the latest batch."""
        df = self.read_all(spark, schema)
        values = [c for c in df.columns if c not in keys and c != "batch"]
        latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
