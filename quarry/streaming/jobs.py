"""Streaming jobs: word counts, citation counts, term-index upserts, daily term counts,
incremental k-means and incremental PageRank.

Every job reads Parquet files as they arrive, keeps its progress and state
in a checkpoint folder, and writes through :class:`BatchTable`, so stopping
and restarting never counts a record twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import STOP_WORDS, index_terms, whitespace_tokens
from quarry.functions.vectors import is_valid_vector
from quarry.operators import clustering as km
from quarry.operators import wiki
from quarry.operators.graph import exact_pagerank, push_changes
from quarry.operators.ordering import exclusive_running_max
from quarry.operators.text import latest_versions
from quarry.session import checkpoint_root
from quarry.sources.tables import SCHEMAS
from quarry.streaming.io import BatchTable, file_stream


def word_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running whitespace-token counts of arriving text files -> ``word, n``.

    An update-mode aggregation emits the words whose counts changed in each
    micro-batch; the table keeps, per word, its latest count.
    """
    files = file_stream(spark, source, SCHEMAS["text_files"], max_files_per_trigger)
    counts = (files.select(F.explode(whitespace_tokens("body")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    out = BatchTable(table)
    out.run(counts, checkpoint).awaitTermination()
    return out.read_latest(spark, ["word"], T.StructType([
        T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]))


def citation_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_late_days: int = 14,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of on-time citation records per cited patent -> ``cited, n``.

    A record more than ``max_late_days`` behind its event time on arrival is
    dropped. Redelivered copies (same citing, cited, recorded_at) count once:
    duplicates are tracked in state under an event-time watermark of the same
    width, which is safe because an on-time copy can never be older than it.
    """
    cites = file_stream(spark, source, SCHEMAS["citations"], max_files_per_trigger)
    late = F.col("arrived_at") > F.col("recorded_at") + F.expr(f"INTERVAL {max_late_days} DAYS")
    on_time = (cites.filter(~late)
               .withWatermark("recorded_at", f"{max_late_days} days")
               .dropDuplicates(["citing", "cited", "recorded_at"]))
    counts = on_time.groupBy("cited").agg(F.count(F.lit(1)).alias("n"))
    out = BatchTable(table)
    out.run(counts, checkpoint).awaitTermination()
    return out.read_latest(spark, ["cited"], T.StructType([
        T.StructField("cited", T.LongType()), T.StructField("n", T.LongType())]))


def index_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        stop_words: list[str] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Term frequencies of the newest version of each path, kept current as versions arrive.

    Each micro-batch writes the term counts of its versions tagged with the
    version key ``(modified_at, file_id)``; readers keep, per path, only the
    rows of the greatest key. A newer version therefore replaces a path's
    terms and an older one arriving later is ignored, whatever the batching.
    -> ``term, path, tf``.
    """
    stop = STOP_WORDS if stop_words is None else stop_words
    files = file_stream(spark, source, SCHEMAS["text_files"], max_files_per_trigger)
    versions = files.select("path", "file_id", "modified_at", "body")
    out = BatchTable(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("path", F.struct("modified_at", "file_id").alias("version"), "body")
        terms = keyed.select("path", "version", F.explode(index_terms("body")).alias("term"))
        # A row without a term marks each version, also those that leave no terms.
        marks = keyed.select("path", "version", F.lit(None).cast("string").alias("term"))
        tf = (terms.filter(~F.col("term").isin(stop)).unionByName(marks)
              .groupBy("path", "version", "term").agg(F.count("term").alias("tf")))
        out.write_batch(tf, batch_id)

    (versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())
    rows = out.read_all(spark, T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("version", T.StructType([T.StructField("modified_at", T.TimestampType()),
                                               T.StructField("file_id", T.LongType())])),
        T.StructField("term", T.StringType()), T.StructField("tf", T.LongType())]))
    newest = rows.groupBy("path").agg(F.max("version").alias("version"))
    current = rows.join(newest, ["path", "version"], "left_semi").filter(F.col("term").isNotNull())
    return current.groupBy("term", "path").agg(F.sum("tf").alias("tf"))


def daily_term_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                            delay_hours: int = 24, stop_words: list[str] | None = None,
                            max_files_per_trigger: int | None = None,
                            final_only: bool = False) -> DataFrame:
    """Index-term counts per UTC day of modification, dropping versions behind a watermark.

    A version's watermark is the latest ``modified_at`` among versions that
    arrived strictly earlier (``ingested_at``) minus ``delay_hours``; a version
    modified before its watermark is dropped. Files must arrive in
    ``ingested_at`` order. Each micro-batch applies the rule row by row: a
    distributed running maximum inside the batch, combined with what earlier
    batches carried over (the latest arrival instant seen, and the maximum
    modification time before it and at it, so ties across batches stay
    exact). Each batch's partial counts and carried marks are saved in its own
    folder, so replays after a restart are idempotent.

    -> ``window_start, term, n`` summed over all batches; with ``final_only``,
    only the days the watermark has passed, whose counts can no longer change.
    """
    stop = STOP_WORDS if stop_words is None else stop_words
    delay = F.expr(f"INTERVAL {int(delay_hours)} HOURS")
    files = file_stream(spark, source, SCHEMAS["text_files"], max_files_per_trigger)
    counts_t = BatchTable(f"{table}/counts")
    marks_t = BatchTable(f"{table}/marks")
    mark_schema = T.StructType([T.StructField("last_in", T.TimestampType()),
                                T.StructField("max_before", T.TimestampType()),
                                T.StructField("max_at", T.TimestampType())])

    def carried(before: int) -> tuple:
        marks = marks_t.read_all(spark, mark_schema).filter(F.col("batch") < before)
        row = marks.orderBy(F.col("batch").desc()).limit(1).collect()
        return (row[0]["last_in"], row[0]["max_before"], row[0]["max_at"]) if row else (None, None, None)

    def write(batch: DataFrame, batch_id: int) -> None:
        last_in, max_before, max_at = carried(batch_id)
        rows = batch.select("ingested_at", "modified_at", "body").persist()
        inner = exclusive_running_max(rows, "ingested_at", "modified_at", "_in")
        prev = F.lit(None).cast("timestamp")
        if last_in is not None:
            both = max_before if max_at is None else (max_at if max_before is None else max(max_before, max_at))
            prev = F.when(F.col("ingested_at") > F.lit(last_in), F.lit(both)).otherwise(F.lit(max_before))
        seen = F.greatest(F.col("_in"), prev)
        kept = inner.filter(seen.isNull() | (F.col("modified_at") >= seen - delay))
        # Midnight UTC of the modification day, whatever the session time zone.
        day = F.timestamp_seconds(F.floor(F.unix_seconds("modified_at") / 86400) * 86400)
        terms = kept.select(day.alias("window_start"),
                            F.explode(index_terms("body")).alias("term"))
        counts_t.write_batch(terms.filter(~F.col("term").isin(stop))
                             .groupBy("window_start", "term").agg(F.count(F.lit(1)).alias("n")), batch_id)
        top = rows.agg(F.max("ingested_at")).first()[0]
        if top is None:
            mark = (last_in, max_before, max_at)
        else:
            m = rows.agg(F.max(F.when(F.col("ingested_at") < F.lit(top), F.col("modified_at"))),
                         F.max(F.when(F.col("ingested_at") == F.lit(top), F.col("modified_at")))).first()
            if last_in is not None and top == last_in:
                mark = (top, max_before, _latest(max_at, m[1]))
            else:
                mark = (top, _latest(max_before, max_at, m[0]), m[1])
        marks_t.write_batch(spark.createDataFrame([mark], mark_schema), batch_id)
        rows.unpersist()

    (files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())
    counts = counts_t.read_all(spark, T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("term", T.StringType()),
        T.StructField("n", T.LongType())]))
    out = counts.groupBy("window_start", "term").agg(F.sum("n").alias("n"))
    if final_only:
        last = carried(1 << 62)
        top = _latest(last[1], last[2])
        if top is None:
            return out.limit(0)
        out = out.filter(F.col("window_start") + F.expr("INTERVAL 1 DAY") <= F.lit(top) - delay)
    return out


def _latest(*values):
    got = [v for v in values if v is not None]
    return max(got) if got else None


def incremental_kmeans_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              init: km.Centers, dim: int, features: str = "features",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running-mean clusters updated by every micro-batch of arriving vectors.

    Each batch assigns its valid points to the current centres and folds them
    in: n' = n + m, c' = (n c + s) / n'. The cluster table after each batch is
    saved as that batch's folder, and the next batch (or a restarted query)
    starts from the latest saved one. -> ``cluster_id, n, center``.
    """
    vectors = file_stream(spark, source, SCHEMAS["vectors"], max_files_per_trigger)
    points = vectors.filter(is_valid_vector(features, dim)).select("vec_id", features)
    out = BatchTable(table)
    start = spark.createDataFrame([(i, 0, [float(x) for x in c]) for i, c in init],
                                  "cluster_id int, n long, center array<double>")

    def latest_clusters(before: int | None = None) -> DataFrame:
        done = out.read_all(spark, T.StructType([
            T.StructField("cluster_id", T.IntegerType()), T.StructField("n", T.LongType()),
            T.StructField("center", T.ArrayType(T.DoubleType()))]))
        if before is not None:
            done = done.filter(F.col("batch") < before)
        last = done.agg(F.max("batch")).first()[0]
        return start if last is None else done.filter(F.col("batch") == last).drop("batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch must not read its own earlier, partial attempt.
        clusters = latest_clusters(before=batch_id)
        updated = km.update_clusters(clusters, batch, dim, features)
        rows = updated.collect()
        out.write_batch(spark.createDataFrame(rows, updated.schema), batch_id)

    (points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())
    return latest_clusters()


def incremental_pagerank_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                error: float = 5e-5, damping: float = 0.85,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Wiki page ranks kept current as revisions arrive -> ``page, rank``.

    Every rank stays within a share ``error`` of what endless rounds over the current links would
    give, however the revisions are batched. The first batch is computed in full. A later one
    compares the new links of each changed page with its old ones, which tells how much rank other
    pages gain or lose, and pushes only these changes through the graph
    (:func:`~quarry.operators.graph.push_changes`). What is too small to push on is saved with the
    ranks and counts again when more comes.

    Three tables are only ever appended to, one folder a batch: link lists, the ids of lists that a
    newer revision replaced, and the ranks that changed. A batch thus scans the saved tables, but
    shuffles and writes no more than it changes. A replayed batch reads only what earlier ones wrote.
    """
    dump = file_stream(spark, source, SCHEMAS["wiki_dump"], max_files_per_trigger)
    least = (1 - damping) * error

    def write(batch: DataFrame, batch_id: int) -> None:
        pages = wiki.parse_pages(batch).filter("well_formed").select(
            "title", "captured_at", "dump_line_id", wiki.link_targets(F.col("body")).alias("links"))
        arrived = latest_versions(pages, "title", ["captured_at", "dump_line_id"],
                                  ["captured_at", "dump_line_id", "links"])
        before = current_links(spark, table, batch_id).select(
            "title", F.struct("captured_at", "dump_line_id").alias("_old"), F.col("links").alias("_links"))
        newer = F.col("_old").isNull() | (F.struct("captured_at", "dump_line_id") > F.col("_old"))
        changed = arrived.join(before, "title", "left").where(newer).checkpoint(eager=True)
        BatchTable(f"{table}/links").write_batch(
            changed.select("title", "captured_at", "dump_line_id", "links"), batch_id)
        BatchTable(f"{table}/replaced").write_batch(
            changed.where("_old is not null").select("_old.dump_line_id"), batch_id)
        links = current_links(spark, table, batch_id + 1).select("title", "links").persist()
        ranks = BatchTable(f"{table}/ranks").read_all(spark, RANK_SCHEMA).where(F.col("batch") < batch_id)
        updated = (_first_ranks(links, error, damping) if ranks.isEmpty()
                   else _updated_ranks(changed, links, ranks, least, damping))
        BatchTable(f"{table}/ranks").write_batch(updated, batch_id)
        links.unpersist()

    checkpoint_root(spark)
    (dump.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())
    return BatchTable(f"{table}/ranks").read_latest(spark, ["page"], RANK_SCHEMA).where(
        "uses > 0").select("page", "rank")


LINK_SCHEMA = (T.StructType().add("title", "string").add("captured_at", "timestamp")
               .add("dump_line_id", "long").add("links", T.ArrayType(T.StringType())))
REPLACED_SCHEMA = T.StructType().add("dump_line_id", "long")
# ``uses`` counts the links that a page takes part in, on either side. Without any, it has no rank.
RANK_SCHEMA = (T.StructType().add("page", "string").add("rank", "double").add("left", "double")
               .add("uses", "long"))


def current_links(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The link list of every page's newest revision, after the batches before ``before``."""
    def rows(name: str, schema: T.StructType) -> DataFrame:
        saved = BatchTable(f"{table}/{name}").read_all(spark, schema)
        return saved if before is None else saved.where(F.col("batch") < before)

    replaced = rows("replaced", REPLACED_SCHEMA).select("dump_line_id")
    return rows("links", LINK_SCHEMA).drop("batch").join(replaced, "dump_line_id", "left_anti")


def _uses(title: str, links: str, sign: int, left: Column) -> Column:
    """For one link list: ``page, left, uses`` of the page itself and of each page it links to."""
    def row(page: Column, left: Column, uses: Column) -> Column:
        return F.struct(page.alias("page"), left.alias("left"), (uses * sign).cast("long").alias("uses"))

    return F.concat(F.array(row(F.col(title), F.lit(0.0), F.size(links))),
                    F.transform(links, lambda dst: row(dst, left * sign / F.size(links), F.lit(1))))


def _first_ranks(links: DataFrame, error: float, damping: float) -> DataFrame:
    edges = links.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
    uses = (links.select(F.explode(_uses("title", "links", 1, F.lit(0.0))).alias("u"))
            .groupBy("u.page").agg(F.sum("u.uses").alias("uses")))
    return exact_pagerank(edges, error, damping).join(uses, "page").select("page", "rank", "left", "uses")


def _updated_ranks(changed: DataFrame, links: DataFrame, ranks: DataFrame, least: float,
                   damping: float) -> DataFrame:
    """The rows of ``ranks`` that ``changed`` link lists alter, with their new values."""
    def known(pages: DataFrame) -> DataFrame:
        """The latest saved ranks of some pages; those without links count as unknown."""
        return (ranks.join(pages.select("page"), "page", "left_semi").groupBy("page")
                .agg(F.max_by(F.struct("rank", "left", "uses"), "batch").alias("_r"))
                .where("_r.uses > 0").select("page", "_r.*"))

    old = known(changed.select(F.col("title").alias("page"))).select(
        F.col("page").alias("title"), (F.col("rank") * damping).alias("_given"))
    given = F.coalesce("_given", F.lit(0.0))
    none = F.array().cast("array<string>")
    moved = (changed.join(old, "title", "left").withColumn("_links", F.coalesce("_links", none))
             .select(F.explode(F.concat(_uses("title", "_links", -1, given),
                                        _uses("title", "links", 1, given))).alias("u"))
             .groupBy("u.page").agg(F.sum("u.left").alias("_left"), F.sum("u.uses").alias("_uses"))
             .checkpoint(eager=True))
    # A page that takes part in links for the first time has its basic rank yet to take up.
    work = (moved.join(known(moved), "page", "left")
            .select("page", F.coalesce("rank", F.lit(0.0)).alias("rank"),
                    (F.coalesce("left", F.lit(1 - damping)) + F.col("_left")).alias("left"),
                    (F.coalesce("uses", F.lit(0)) + F.col("_uses")).alias("uses"))
            .select("page", *(F.when(F.col("uses") > 0, F.col(c)).otherwise(0.0).alias(c)
                              for c in ("rank", "left")), "uses")
            .checkpoint(eager=True))
    moving = F.abs("left") > least
    while not work.where(moving).isEmpty():
        pushed = push_changes(work.where(moving).select("page", "left"), links, least, damping)
        # Pages that only the changes reached bring along what was saved with them.
        reached = known(pushed.join(work, "page", "left_anti"))
        resting = work.withColumn("left", F.when(moving, 0.0).otherwise(F.col("left")))
        work = (resting.unionByName(reached).join(pushed.withColumnRenamed("left", "_left"), "page", "left")
                .select("page", (F.col("rank") + F.coalesce("gained", F.lit(0.0))).alias("rank"),
                        (F.col("left") + F.coalesce("_left", F.lit(0.0))).alias("left"), "uses")
                .checkpoint(eager=True))
    return work
