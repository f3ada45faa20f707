"""Streaming jobs run over the project tables until caught up, returning their final tables.

Each function treats one table file as the arriving input, keeps its
checkpoint and output under a fresh folder below the checkpoint root, runs
the stream until it has consumed everything available, and returns the
resulting table. Rerunning a job with the same folders resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import STOP_WORDS
from quarry.operators.clustering import first_rows_as_centers
from quarry.operators.graph import exact_pagerank
from quarry.operators.vectors import valid_points
from quarry.session import scratch_path
from quarry.sources.tables import read_table, table_path
from quarry.streaming import jobs
from quarry.streaming.io import exact_file_glob


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _source(data_dir: str, name: str) -> str:
    return exact_file_glob(table_path(data_dir, name))


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of text files consumed as a stream, restart-safe."""
    table, ck = _folders(spark, "stream-words")
    return jobs.word_count_stream(spark, _source(data_dir, "text_files"), table, ck)


def streaming_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation counts per cited patent from the record stream, without records over 14 days late."""
    table, ck = _folders(spark, "stream-cites")
    return jobs.citation_count_stream(spark, _source(data_dir, "citations"), table, ck)


STREAMING_CITATION_COUNTS_SQL = """
SELECT cited, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT DISTINCT citing, cited, recorded_at FROM citations
  WHERE arrived_at - recorded_at <= INTERVAL 14 DAYS)
GROUP BY cited
"""


def streaming_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies of the newest version of each path, maintained from the file stream."""
    table, ck = _folders(spark, "stream-index")
    return jobs.index_upsert_stream(spark, _source(data_dir, "text_files"), table, ck)


_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)

STREAMING_INDEX_UPSERT_SQL = f"""
WITH newest AS (SELECT path, arg_max(body, (modified_at, file_id)) AS body FROM text_files GROUP BY path)
SELECT term, path, CAST(count(*) AS BIGINT) AS tf
FROM (SELECT path, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS term FROM newest)
WHERE term NOT IN ({_STOP_SQL})
GROUP BY term, path
"""


def windowed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-term counts per UTC day of modification from the file stream, behind a 24-hour watermark.

    A version's watermark is the latest modification time among versions that
    arrived strictly before it, minus 24 hours; versions modified before it
    are dropped. The stream applies this rule row by row in every micro-batch.
    """
    table, ck = _folders(spark, "stream-daily-terms")
    return jobs.daily_term_count_stream(spark, _source(data_dir, "text_files"), table, ck)


WINDOWED_TERM_COUNTS_SQL = f"""
WITH g AS (SELECT ingested_at, max(modified_at) AS m FROM text_files GROUP BY ingested_at),
p AS (SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM g),
k AS (SELECT t.* FROM text_files t JOIN p USING (ingested_at)
      WHERE p.seen IS NULL OR t.modified_at >= p.seen - INTERVAL 24 HOURS)
SELECT date_trunc('day', modified_at) AS window_start, term, CAST(count(*) AS BIGINT) AS n
FROM (SELECT modified_at, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS term FROM k)
WHERE term NOT IN ({_STOP_SQL})
GROUP BY 1, 2
"""


def incremental_kmeans_stream(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cluster centres updated micro-batch by micro-batch as vectors arrive."""
    pts = valid_points(read_table(spark, data_dir, "vectors"), 8)
    init = first_rows_as_centers(pts, k)
    table, ck = _folders(spark, "stream-kmeans")
    return jobs.incremental_kmeans_stream(spark, _source(data_dir, "vectors"), table, ck, init, 8)


def incremental_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki page ranks maintained from the revision stream by pushing only their changes."""
    table, ck = _folders(spark, "stream-pagerank")
    return jobs.incremental_pagerank_stream(spark, _source(data_dir, "wiki_dump"), table, ck)


def incremental_pagerank_batches(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Page ranks after the dump arrived in several batches, beside a full recomputation.

    The dump is delivered in order of ``captured_at``, and the saved ranks are brought up to date
    after each delivery. -> ``page, rank, full_rank``.
    """
    dump = read_table(spark, data_dir, "wiki_dump")
    captured = F.unix_micros("captured_at")
    cuts = dump.select(captured.cast("double").alias("t")).approxQuantile(
        "t", [i / batches for i in range(1, batches)], 0.01)
    table, ck = _folders(spark, "stream-pagerank-batches")
    source = scratch_path(spark, "wiki-deliveries")
    delivery = F.lit(0)
    for cut in cuts:
        delivery = delivery + (captured > cut).cast("int")
    for i in range(batches):
        dump.where(delivery == i).write.mode("append").parquet(source)
        ranks = jobs.incremental_pagerank_stream(spark, source, table, ck)
    edges = jobs.current_links(spark, table).select(F.explode("links").alias("dst"), F.col("title").alias("src"))
    full = exact_pagerank(edges, 5e-5).select("page", F.col("rank").alias("full_rank"))
    return ranks.join(full, "page", "full")
