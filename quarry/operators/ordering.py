"""Global positions (1, 2, 3, ...) in a total order, without a single-partition window.

The table is range-partitioned on the order, sorted within partitions, and
each row gets its index inside its partition. Per-partition counts (one row
per partition) give each partition's starting offset. Work stays spread over
all partitions; only the partition counts reach one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column following ``order``, which must be a total order.

    The ranked rows are checkpointed (reliably, under ``spark.checkpoint.dir``)
    so the counting pass and the numbering pass read the same partitions even
    if an executor is lost in between.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ranked = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
              .drop("_mid")
              .checkpoint(eager=True))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_start"))
    starts = starts.fillna(0, subset=["_start"])
    # One row per partition, so the broadcast is bounded by the partition count.
    return (ranked.join(F.broadcast(starts), "_pid")
            .withColumn(name, F.col("_start") + F.col("_idx") + F.lit(1))
            .drop("_pid", "_idx", "_start"))


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out: str,
                          partitions: int | None = None) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over rows with a strictly smaller ``order_col``.

    Distinct order values are range-partitioned; each partition's maximum
    (one row per partition) gives the carry into the next partition, and a
    window inside each range partition finishes the prefix. No step gathers
    the table into one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    g = (df.groupBy(order_col).agg(F.max(value_col).alias("_m"))
         .repartitionByRange(n, order_col)
         .withColumn("_pid", F.spark_partition_id())
         .checkpoint(eager=True))
    carry = g.groupBy("_pid").agg(F.max("_m").alias("_pm")).select(
        "_pid", F.max("_pm").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    inner = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    pref = (g.withColumn("_in", F.max("_m").over(inner))
            .join(F.broadcast(carry), "_pid")  # one row per partition
            .select(order_col, F.greatest("_in", "_carry").alias(out)))
    return df.join(pref, order_col, "left")
