"""Citation and patent statistics over ``citations`` and ``patents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bayes
from quarry.operators import citations as ops
from quarry.operators import clustering as km
from quarry.operators.graph import pagerank
from quarry.operators.vectors import share_vectors
from quarry.session import scratch_path
from quarry.sources.files import write_lines
from quarry.sources.store import RoundStore
from quarry.sources.tables import SCHEMAS, read_table


def _cites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citations")


def citation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cited patent, the sorted distinct patents citing it."""
    return ops.citation_lists(_cites(spark, data_dir))


CITATION_LISTS_SQL = """
SELECT cited, list(DISTINCT citing ORDER BY citing) AS citing FROM citations GROUP BY cited
"""


def _piece_lines(cites: DataFrame, size: int) -> DataFrame:
    pieces = ops.list_pieces(ops.citation_pairs(cites), "cited", "citing", size)
    return pieces.select("cited", "piece", F.concat(
        F.col("cited").cast("string"), F.lit("\t"), F.array_join("members", ",")).alias("line"))


def citation_lists_export(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Citation lists as ``cited<TAB>c1,c2,...`` lines in numbered pieces of at most ``size`` patents."""
    return _piece_lines(_cites(spark, data_dir), size)


CITATION_LISTS_EXPORT_SQL = """
WITH r AS (SELECT cited, citing, row_number() OVER (PARTITION BY cited ORDER BY citing) - 1 AS k
           FROM (SELECT DISTINCT cited, citing FROM citations))
SELECT cited, k // 1000 + 1 AS piece, cited || chr(9) || string_agg(citing, ',' ORDER BY citing) AS line
FROM r GROUP BY 1, 2
"""


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct citing patents per cited patent."""
    return ops.citation_counts(_cites(spark, data_dir))


CITATION_COUNTS_SQL = """
SELECT cited, CAST(count(DISTINCT citing) AS BIGINT) AS n FROM citations GROUP BY cited
"""


def citation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many patents are cited exactly n times, for every n that occurs."""
    return ops.citation_histogram(ops.citation_counts(_cites(spark, data_dir)))


CITATION_HISTOGRAM_SQL = f"""
SELECT n, CAST(count(*) AS BIGINT) AS patents FROM ({CITATION_COUNTS_SQL}) GROUP BY n
"""


def patent_count_by_attribute(spark: SparkSession, data_dir: str,
                              column: str = "country") -> DataFrame:
    """Distinct patents per value of ``column`` (country by default)."""
    return ops.count_by(read_table(spark, data_dir, "patents"), "patent_id", column)


PATENT_COUNT_BY_ATTRIBUTE_SQL = """
SELECT country AS value, CAST(count(DISTINCT patent_id) AS BIGINT) AS n
FROM patents GROUP BY country
"""


def citation_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct citations between known patents by citing grant year and cited category."""
    return ops.counts_by_year_and_category(_cites(spark, data_dir),
                                           read_table(spark, data_dir, "patents"))


CITATION_COUNTS_BY_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT patent_id, grant_year, category FROM patents),
c AS (SELECT DISTINCT citing, cited FROM citations)
SELECT a.grant_year, b.category, CAST(count(*) AS BIGINT) AS n
FROM c JOIN p a ON c.citing = a.patent_id JOIN p b ON c.cited = b.patent_id
GROUP BY 1, 2
"""


def co_citation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of patents cited together, with the number of patents citing both."""
    return ops.co_citation_pairs(_cites(spark, data_dir))


CO_CITATION_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT citing, cited FROM citations)
SELECT x.cited AS a, y.cited AS b, CAST(count(*) AS BIGINT) AS n
FROM c x JOIN c y ON x.citing = y.citing AND x.cited < y.cited
GROUP BY 1, 2
"""


STATE_ATTRS = ["assignee_id", "nclass", "category"]


def missing_state_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest state of every US patent without one, by naive Bayes over ``STATE_ATTRS``."""
    known = read_table(spark, data_dir, "patents").where("country = 'US'").select(
        "patent_id", "state", *STATE_ATTRS).dropDuplicates(["patent_id"])
    path = scratch_path(spark, "state-model")
    bayes.bayes_fit(known, "state", STATE_ATTRS).write.parquet(path)
    model = spark.read.parquet(path)
    return bayes.bayes_predict(known.where("state is null"), model, STATE_ATTRS, bayes.classes_of(model),
                               "patent_id").withColumnRenamed("label", "state")


MISSING_STATE_FILL_SQL = f"""
WITH p AS (SELECT DISTINCT patent_id, state, {', '.join(STATE_ATTRS)} FROM patents WHERE country = 'US'),
t AS (SELECT * FROM p WHERE state IS NOT NULL),
c AS (SELECT state, count(*) AS n FROM t GROUP BY state),
{', '.join(f"m{i} AS (SELECT state, {a} AS v, count(*) AS n FROM t GROUP BY ALL)" for i, a in enumerate(STATE_ATTRS))},
s AS (SELECT q.patent_id, c.state, CAST(c.n AS HUGEINT) {' '.join(f'* coalesce(m{i}.n, 0)' for i in range(3))} AS score
      FROM p q CROSS JOIN c
      {' '.join(f"LEFT JOIN m{i} ON m{i}.state = c.state AND m{i}.v IS NOT DISTINCT FROM q.{a}" for i, a in enumerate(STATE_ATTRS))}
      WHERE q.state IS NULL)
SELECT patent_id, arg_min(state, (-score, state)) AS state, CAST(max(score) AS DOUBLE) AS score
FROM s GROUP BY patent_id
"""


def assignee_portfolio_clusters(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = 20,
                                store_path: str | None = None) -> DataFrame:
    """Patent owners in ``k`` groups by the shares of their patents in each technology category.

    The clusters start from the owners with most patents; their final centres stay in the store.
    """
    owned = read_table(spark, data_dir, "patents").select("patent_id", "assignee_id", "category").distinct()
    path = scratch_path(spark, "portfolios")
    share_vectors(owned, "assignee_id", "category").write.parquet(path)
    owners = spark.read.parquet(path)
    largest = owners.orderBy(F.desc("n"), "assignee_id").limit(k).select("features").collect()
    store = RoundStore(spark, store_path or scratch_path(spark, "portfolio-clusters"), fresh=store_path is None)
    centers = km.kmeans_any_width(owners, [(i, r[0]) for i, r in enumerate(largest, 1)], rounds, store)
    return km.assign_any_width(owners, centers).select("assignee_id", F.col("n").alias("patents"), "cluster_id")


def citation_pagerank(spark: SparkSession, data_dir: str, rounds: int = 10,
                      store_path: str | None = None) -> DataFrame:
    """Ten PageRank rounds over distinct citation pairs -> ``patent, rank``.

    Rounds are saved under ``store_path`` (a fresh folder below the checkpoint
    root by default); rerunning with the same path resumes.
    """
    store = RoundStore(spark, store_path or scratch_path(spark, "citation-pagerank"), fresh=store_path is None)
    edges = ops.citation_pairs(_cites(spark, data_dir)).select(
        F.col("citing").alias("src"), F.col("cited").alias("dst"))
    ranks = pagerank(edges, rounds, store)
    return ranks.select(F.col("page").alias("patent"), "rank")


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of citations per cited patent."""
    counts = ops.citation_counts(_cites(spark, data_dir))
    return ops.quantiles(counts, "n", [0.5, 0.9, 0.99, 0.999])


def approx_heavy_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents receiving at least 0.1% of all distinct citation pairs, with their counts."""
    counts = ops.citation_counts(_cites(spark, data_dir))
    return ops.heavy_hitters(counts, "cited", 0.001)


def _read_cites(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["citations"]).parquet(path)


def run_citation_counts(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Entry point: write ``cited<TAB>n`` lines."""
    out = ops.citation_counts(_read_cites(spark, input_path))
    write_lines(out.select(F.concat_ws("\t", F.col("cited").cast("string"),
                                       F.col("n").cast("string"))), output_path)


def run_citation_lists(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Entry point: write ``cited<TAB>c1,c2,...`` lines."""
    out = ops.citation_lists(_read_cites(spark, input_path))
    write_lines(out.select(F.concat(F.col("cited").cast("string"), F.lit("\t"),
                                    F.array_join(F.col("citing").cast("array<string>"), ","))),
                output_path)


def run_citation_lists_export(spark: SparkSession, input_path: str, output_path: str,
                              size: int = 1000) -> None:
    """Entry point: write ``cited<TAB>c1,c2,...`` lines with at most ``size`` citing patents each.

    Lines come in order of the cited patent and piece.
    """
    lines = _piece_lines(_read_cites(spark, input_path), size)
    write_lines(lines.orderBy("cited", "piece").select("line"), output_path)


def run_citation_histogram(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Entry point: write ``n<TAB>patents`` lines."""
    out = ops.citation_histogram(ops.citation_counts(_read_cites(spark, input_path)))
    write_lines(out.select(F.concat_ws("\t", F.col("n").cast("string"),
                                       F.col("patents").cast("string"))), output_path)


def run_count_by(spark: SparkSession, input_path: str, output_path: str, column: str) -> None:
    """Entry point: write ``value<TAB>n`` lines of distinct patents per ``column`` value."""
    pats = spark.read.schema(SCHEMAS["patents"]).parquet(input_path)
    out = ops.count_by(pats, "patent_id", column)
    write_lines(out.select(F.concat_ws("\t", F.coalesce("value", F.lit("")),
                                       F.col("n").cast("string"))), output_path)


def run_citation_pagerank(spark: SparkSession, input_path: str, output_path: str, rounds: int,
                          store_path: str) -> None:
    """Entry point: rank patents by PageRank over citation records, writing ``patent<TAB>rank`` lines.

    The distinct edge table is saved once and every round's ranks are saved
    under ``store_path``; rerunning resumes after the last finished round.
    """
    edges = ops.citation_pairs(_read_cites(spark, input_path)).select(
        F.col("citing").alias("src"), F.col("cited").alias("dst"))
    ranks = pagerank(edges, rounds, RoundStore(spark, store_path))
    write_lines(ranks.select(F.concat_ws("\t", F.col("page").cast("string"),
                                         F.col("rank").cast("string"))), output_path)


def pagerank_sql(edges_sql: str, rounds: int, damping: float = 0.85) -> str:
    """Plain SQL for ``rounds`` PageRank rounds from 1.0 over the edge bag ``edges_sql(src, dst)``."""
    parts = [f"e AS ({edges_sql})",
             "d AS (SELECT src, 1.0 / count(*) AS w FROM e GROUP BY src)",
             "v AS (SELECT src AS page FROM e UNION SELECT dst FROM e)",
             "r0 AS (SELECT page, 1.0 AS rank FROM v)"]
    for k in range(1, rounds + 1):
        parts.append(
            f"r{k} AS (SELECT v.page, {1 - damping} + {damping} * coalesce(s.t, 0) AS rank FROM v "
            f"LEFT JOIN (SELECT e.dst, sum(r.rank * d.w) AS t FROM e JOIN d ON e.src = d.src "
            f"JOIN r{k - 1} r ON r.page = e.src GROUP BY e.dst) s ON s.dst = v.page)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT page, rank FROM r{rounds}"


CITATION_PAGERANK_SQL = pagerank_sql(
    "SELECT DISTINCT citing AS src, cited AS dst FROM citations", 10).replace(
    f"SELECT page, rank FROM r10", "SELECT page AS patent, rank FROM r10")
