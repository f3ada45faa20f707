"""Wiki jobs over raw ``wiki_dump`` lines: pages, links, link graph, PageRank, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import wiki as ops
from quarry.operators.graph import (pagerank, pagerank_round, ranked_pages, vertices_of,
                                   weighted_edges)
from quarry.operators.text import latest_versions
from quarry.plans.patents import pagerank_sql
from quarry.session import scratch_path
from quarry.sources.files import read_ranked_lists, write_lines, write_ranked_lists
from quarry.sources.store import RoundStore, upsert_latest
from quarry.sources.tables import SCHEMAS, read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_pages(read_table(spark, data_dir, "wiki_dump"))


def wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and body of every well-formed dump line."""
    return _pages(spark, data_dir).filter("well_formed").select("dump_line_id", "title", "body")


_PAGES_SQL = r"""
m AS (SELECT dump_line_id, line, captured_at,
             strpos(line, '&lttitle&gt') AS t1, strpos(line, '&lttext xml:space') AS x1 FROM wiki_dump),
m2 AS (SELECT *, CASE WHEN t1 > 0 THEN strpos(line[t1 + 11:], '&lt/title&gt') END AS t2r,
              CASE WHEN x1 > 0 THEN strpos(line[x1 + 17:], '&lt/text&gt') END AS x2r FROM m),
pages AS (SELECT dump_line_id, captured_at,
                 replace(line[t1 + 11:t1 + 11 + t2r - 2], ',', '_') AS title,
                 line[x1 + 17:x1 + 17 + x2r - 2] AS body
          FROM m2 WHERE t1 > 0 AND t2r > 0 AND x1 > 0 AND x2r > 0)
"""

WIKI_PAGES_SQL = "WITH " + _PAGES_SQL + "SELECT dump_line_id, title, body FROM pages"


def wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, normalised internal links of every page, in text order."""
    return ops.links(_pages(spark, data_dir))


_LINKS_SQL = _PAGES_SQL + r""",
c0 AS (SELECT dump_line_id, title, unnest(regexp_extract_all(body, '\[[^\n]+?\]')) AS c,
              generate_subscripts(regexp_extract_all(body, '\[[^\n]+?\]'), 1) AS k FROM pages),
c1 AS (SELECT *, CASE WHEN starts_with(c, '[[') THEN 2 ELSE 1 END AS s, length(c) AS n FROM c0),
c2 AS (SELECT dump_line_id, title, k, c[s + 1:n - 1] AS inr FROM c1
       WHERE NOT (n < s + 2 OR n > 100 OR c[s + 1:s + 1] IN ('#', ',', '.', '&', '''', '-', '{')
                  OR contains(c, ':') OR contains(c, ',') OR contains(c, '&'))),
c3 AS (SELECT dump_line_id, title, k,
              regexp_replace(CASE WHEN contains(inr, '#') THEN split_part(inr, '#', 1)
                                  WHEN contains(inr, '|') THEN split_part(inr, '|', 1)
                                  ELSE inr END, '[ \t\n\x0B\f\r]', '_', 'g') AS dst FROM c2),
links AS (SELECT dump_line_id, CAST(row_number() OVER (PARTITION BY dump_line_id ORDER BY k) - 1 AS INTEGER) AS pos,
                 title AS src, dst FROM c3 WHERE dst <> '')
"""

WIKI_LINKS_SQL = "WITH " + _LINKS_SQL + "SELECT dump_line_id, pos, src, dst FROM links"


def link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency list of every page title with starting rank 1.0."""
    return ops.link_graph(_pages(spark, data_dir))


LINK_GRAPH_SQL = "WITH " + _LINKS_SQL + """
SELECT t.title AS page, 1.0 AS rank,
       coalesce(list(l.dst ORDER BY l.dump_line_id, l.pos) FILTER (WHERE l.dst IS NOT NULL), []) AS links
FROM (SELECT DISTINCT title FROM pages) t LEFT JOIN links l ON l.src = t.title
GROUP BY t.title
"""


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One PageRank round from rank 1.0 over the bag of wiki links."""
    edges = ops.links(_pages(spark, data_dir)).select("src", "dst")
    ranks = vertices_of(edges).withColumn("rank", F.lit(1.0))
    return pagerank_round(weighted_edges(edges), ranks, vertices_of(edges))


PAGERANK_STEP_SQL = pagerank_sql(
    "WITH " + _LINKS_SQL + " SELECT src, dst FROM links", 1).replace("WITH e AS (WITH ", "WITH e AS (WITH ")


def _wiki_pagerank(spark: SparkSession, dump: DataFrame, rounds: int, store_path: str | None):
    pages = ops.parse_pages(dump)
    edges = ops.links(pages).select("src", "dst")
    store = RoundStore(spark, store_path or scratch_path(spark, "wiki-pagerank"), fresh=store_path is None)
    return pagerank(edges, rounds, store)


def pagerank_wiki(spark: SparkSession, data_dir: str, rounds: int = 10,
                  store_path: str | None = None) -> DataFrame:
    """Ten PageRank rounds over the wiki link graph, with each page's place in the ranking."""
    ranks = _wiki_pagerank(spark, read_table(spark, data_dir, "wiki_dump"), rounds, store_path)
    return ranked_pages(ranks)


PAGERANK_WIKI_SQL = ("WITH pr AS (" + pagerank_sql(
    "WITH " + _LINKS_SQL + " SELECT src, dst FROM links", 10) + """)
SELECT page, rank, CAST(row_number() OVER (ORDER BY rank DESC, page) AS BIGINT) AS position FROM pr
""")


def run_pagerank_wiki(spark: SparkSession, input_path: str, output_path: str,
                      rounds: int = 10, store_path: str | None = None) -> dict[str, int]:
    """Entry point: raw dump -> ``page<TAB>rank`` lines in ranking order.

    Rounds are saved under ``store_path`` and a rerun with the same path
    resumes after the last finished round. Returns the malformed-line count.
    """
    dump = spark.read.schema(SCHEMAS["wiki_dump"]).parquet(input_path)
    malformed = ops.parse_pages(dump).filter(~F.col("well_formed")).count()
    ranks = _wiki_pagerank(spark, dump, rounds, store_path)
    out = ranks.orderBy(F.col("rank").desc(), F.col("page"))
    write_lines(out.select(F.concat_ws("\t", "page", F.col("rank").cast("string"))), output_path)
    return {"malformed": malformed}


def resume_pagerank(lists: DataFrame, rounds: int, store: RoundStore) -> DataFrame:
    """``rounds`` more PageRank rounds from saved ``page, rank, links`` rows, one for each vertex."""
    edges = lists.select(F.col("page").alias("src"), F.explode("links").alias("dst"))
    ranks = pagerank(edges, rounds, store, start=lists.select("page", "rank"))
    return ranks.join(lists.select("page", "links"), "page")


def run_pagerank_resume(spark: SparkSession, lists_path: str, output_path: str, rounds: int,
                        store_path: str) -> None:
    """Entry point: continue PageRank from saved link lists and write them again with their new ranks.

    The output has the layout of the input, ``page<TAB>rank<TAB>l1,l2,...``, so it can be loaded again.
    """
    lists = resume_pagerank(read_ranked_lists(spark, lists_path), rounds, RoundStore(spark, store_path))
    write_ranked_lists(lists, output_path)


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets with no page of their own, with link and source-page counts."""
    return ops.dangling(_pages(spark, data_dir))


DANGLING_LINKS_SQL = "WITH " + _LINKS_SQL + """
SELECT dst, CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT src) AS BIGINT) AS pages
FROM links WHERE dst NOT IN (SELECT title FROM pages) GROUP BY dst
"""


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest revision of each title (greatest captured_at, then dump_line_id)."""
    return latest_versions(pages.filter("well_formed"), "title", ["captured_at", "dump_line_id"],
                           ["dump_line_id", "captured_at", "body"])


def wiki_page_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page table keeping the latest revision of each title."""
    return latest_pages(_pages(spark, data_dir))


WIKI_PAGE_UPSERT_SQL = "WITH " + _PAGES_SQL + """
SELECT title, arg_max(dump_line_id, (captured_at, dump_line_id)) AS dump_line_id,
       max(captured_at) AS captured_at, arg_max(body, (captured_at, dump_line_id)) AS body
FROM pages GROUP BY title
"""


def run_wiki_pages(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Entry point: parse a dump into a ``dump_line_id, title, body`` table; returns the malformed count."""
    pages = ops.parse_pages(spark.read.schema(SCHEMAS["wiki_dump"]).parquet(input_path)).persist()
    pages.filter("well_formed").select("dump_line_id", "title", "body").write.mode(
        "overwrite").parquet(output_path)
    malformed = pages.filter(~F.col("well_formed")).count()
    pages.unpersist()
    return {"malformed": malformed}


def run_link_graph(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Entry point: write ``page<TAB>1.0<TAB>l1,l2,...`` adjacency lines."""
    pages = ops.parse_pages(spark.read.schema(SCHEMAS["wiki_dump"]).parquet(input_path))
    graph = ops.link_graph(pages)
    write_lines(graph.select(F.concat_ws("\t", "page", F.format_string("%.1f", "rank"),
                                         F.array_join("links", ","))), output_path)


def run_wiki_page_upsert(spark: SparkSession, input_path: str, table_path: str) -> dict[str, int]:
    """Entry point: merge the revisions at ``input_path`` into the title-keyed page table.

    Malformed lines are skipped and counted. Merging the same revisions again,
    or an older revision later, leaves the table unchanged.
    """
    pages = ops.parse_pages(spark.read.schema(SCHEMAS["wiki_dump"]).parquet(input_path)).persist()
    malformed = pages.filter(~F.col("well_formed")).count()
    upsert_latest(RoundStore(spark, table_path), pages.filter("well_formed"), "title",
                  ["captured_at", "dump_line_id"], ["dump_line_id", "captured_at", "body"])
    pages.unpersist()
    return {"malformed": malformed}
