"""Citation statistics over ``citing, cited`` records.

Repeated records and repeated citations count once, so every statistic starts
from distinct pairs. Distinct pairs are hashed on both ids, so a landmark
patent cited by a large share of all records does not land in one task; counts
per cited patent then use partial aggregation, which also absorbs that skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_global_position
from quarry.operators.skew import pairs_in_groups
from quarry.session import checkpoint_root


# Citations compress so well that a shuffled partition of ordinary size holds many millions of them.
# So partitions are made by rows where a task keeps its rows in memory.
ROWS_PER_TASK = 250_000


def _tasks(rows: int | None) -> int:
    return max(1, -(-int(rows or 0) // ROWS_PER_TASK))


def citation_pairs(cites: DataFrame) -> DataFrame:
    return cites.select("citing", "cited").distinct()


def citation_lists(cites: DataFrame) -> DataFrame:
    """For every cited patent, its sorted distinct citing patents -> ``cited, citing``."""
    return (citation_pairs(cites).groupBy("cited")
            .agg(F.sort_array(F.collect_list("citing")).alias("citing")))


def list_pieces(pairs: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Each key's sorted members, cut from the start into pieces of ``size`` -> ``<key>, piece, members``.

    Pairs must be distinct. Members get their numbers from a global order that is spread over all
    tasks, so the list of one very frequent key is neither sorted nor gathered in a single task.
    """
    placed = with_global_position(pairs.select(key, member), [F.col(key), F.col(member)], "_at")
    starts = placed.groupBy(key).agg(F.min("_at").alias("_start"))
    piece = F.floor((F.col("_at") - F.col("_start")) / size) + 1
    return (placed.join(starts, key).groupBy(key, piece.alias("piece"))
            .agg(F.sort_array(F.collect_list(member)).alias("members")))


def citation_counts(cites: DataFrame) -> DataFrame:
    """Distinct citing patents per cited patent -> ``cited, n``; uncited patents are absent."""
    return citation_pairs(cites).groupBy("cited").agg(F.count(F.lit(1)).alias("n"))


def citation_histogram(counts: DataFrame) -> DataFrame:
    """How many patents are cited exactly ``n`` times -> ``n, patents``."""
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias("patents"))


def count_by(df: DataFrame, key: str, column: str) -> DataFrame:
    """Distinct ``key`` values per value of ``column`` (null is a group) -> ``value, n``."""
    return (df.select(key, column).distinct().groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col(column).cast("string").alias("value"), "n"))


def counts_by_year_and_category(cites: DataFrame, patents: DataFrame) -> DataFrame:
    """Distinct citation pairs between known patents by citing grant year and cited category.

    The pairs are first reduced to ``(grant_year, cited)`` counts, so a heavily
    cited patent reaches the second join as a few dozen rows, not as all of
    its citations.
    """
    pat = patents.select("patent_id", "grant_year", "category").dropDuplicates(["patent_id"])
    tasks = _tasks(cites.count())
    by_year = (cites.select("citing", "cited").repartition(tasks, "citing", "cited").distinct()
               .repartition(tasks, "citing")
               .join(pat.select(F.col("patent_id").alias("citing"), "grant_year"), "citing")
               .select("grant_year", "cited").repartition(tasks, "grant_year", "cited")
               .groupBy("grant_year", "cited").agg(F.count(F.lit(1)).alias("_n")))
    return (by_year.repartition(tasks, "cited")
            .join(pat.select(F.col("patent_id").alias("cited"), "category"), "cited")
            .groupBy("grant_year", "category").agg(F.sum("_n").alias("n")))


def co_citation_pairs(cites: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of patents cited together, with the number of patents citing both.

    Most pairs occur once, so they go straight to the task that counts them.
    """
    checkpoint_root(cites.sparkSession)
    distinct = (cites.select("citing", "cited").repartition(_tasks(cites.count()), "citing", "cited")
                .distinct().checkpoint(eager=True))
    size = F.col("count").cast("double")
    n_pairs = distinct.groupBy("citing").count().agg(F.sum(size * (size - 1) / 2)).first()[0]
    tasks = _tasks(n_pairs)
    return (pairs_in_groups(distinct, "citing", "cited", tasks=tasks).select("a", "b").repartition(tasks, "a", "b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))


def quantiles(values: DataFrame, col: str, qs: list[float], accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of ``col`` (rank error about 1 / accuracy) -> ``q, value``."""
    agg = values.agg(F.percentile_approx(F.col(col).cast("double"), qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("k", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("k") + 1).alias("q"),
        "value")


def heavy_hitters(counts: DataFrame, key: str, share: float) -> DataFrame:
    """Keys whose count is at least ``share`` of the total -> ``<key>, n``.

    The counts are exact (partial aggregation), so the result has no false
    positives or misses; only the one-number total reaches the driver. The
    counts are checkpointed first, so the total and the filter read them
    instead of aggregating the records twice.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.filter(F.col("n") >= F.lit(share * total))
            .select(key, F.col("n").cast("double").alias("n")))
