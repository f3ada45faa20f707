"""Streaming jobs fed file by file, stopped and restarted, compared with the batch results."""

import datetime
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quarry.operators.clustering import kmeans, update_clusters
from quarry.plans import text
from quarry.sources.store import RoundStore
from quarry.sources.tables import SCHEMAS, table_path
from quarry.streaming import jobs
from tests.compare import assert_same, duck


def stage(src_table, folder, order_col, parts):
    """Split a table into ``parts`` files in arrival order; returns a function adding the next files."""
    t = pq.read_table(src_table)
    t = t.take(pc.sort_indices(t, sort_keys=[(order_col, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    chunks = [t.slice(i * step, step) for i in range(parts)]
    state = {"next": 0}

    base = time.time() - 3600

    def add(count):
        for _ in range(count):
            i = state["next"]
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(chunks[i], path)
            # Files are picked up in modification-time order; make arrival order explicit.
            os.utime(path, (base + i, base + i))
            state["next"] += 1
    return add


@pytest.fixture
def dirs(tmp_path):
    return {k: str(tmp_path / k) for k in ("src", "table", "ck")}


def test_word_count_stream_restart(spark, sf01, dirs):
    add = stage(table_path(sf01, "text_files"), dirs["src"], "ingested_at", 4)
    add(2)
    jobs.word_count_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=1)
    add(2)
    out = jobs.word_count_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=1)
    assert_same(out, duck(sf01), text.WORD_COUNT_SQL)
    again = jobs.word_count_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=1)
    assert_same(again, duck(sf01), text.WORD_COUNT_SQL)


def test_citation_stream_restart(spark, sf01, dirs):
    from quarry.plans.streams import STREAMING_CITATION_COUNTS_SQL
    add = stage(table_path(sf01, "citations"), dirs["src"], "arrived_at", 3)
    add(1)
    jobs.citation_count_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=1)
    add(2)
    out = jobs.citation_count_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=1)
    assert_same(out, duck(sf01), STREAMING_CITATION_COUNTS_SQL)


def test_index_upsert_stream_any_batching(spark, sf01, dirs):
    from quarry.plans.streams import STREAMING_INDEX_UPSERT_SQL
    add = stage(table_path(sf01, "text_files"), dirs["src"], "ingested_at", 5)
    add(3)
    jobs.index_upsert_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=2)
    add(2)
    out = jobs.index_upsert_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=1)
    assert_same(out, duck(sf01), STREAMING_INDEX_UPSERT_SQL)


def test_incremental_kmeans_counts_every_point(spark, sf01, dirs):
    from quarry.operators.clustering import first_rows_as_centers
    from quarry.operators.vectors import valid_points
    from quarry.sources.tables import read_table
    pts = valid_points(read_table(spark, sf01, "vectors"), 8)
    init = first_rows_as_centers(pts, 4)
    add = stage(table_path(sf01, "vectors"), dirs["src"], "vec_id", 3)
    add(3)
    out = jobs.incremental_kmeans_stream(spark, dirs["src"], dirs["table"], dirs["ck"], init, 8,
                                         max_files_per_trigger=1)
    assert sum(r["n"] for r in out.collect()) == pts.count()


def test_daily_term_counts_stream_applies_the_row_rule_exactly(spark, sf01, dirs):
    from quarry.plans.streams import WINDOWED_TERM_COUNTS_SQL
    add = stage(table_path(sf01, "text_files"), dirs["src"], "ingested_at", 6)
    add(4)
    jobs.daily_term_count_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=1)
    add(2)
    out = jobs.daily_term_count_stream(spark, dirs["src"], dirs["table"], dirs["ck"], max_files_per_trigger=2)
    assert_same(out, duck(sf01), WINDOWED_TERM_COUNTS_SQL)
    final = jobs.daily_term_count_stream(spark, dirs["src"], dirs["table"], dirs["ck"], final_only=True)
    assert 0 < final.count() <= out.count()


def test_incremental_pagerank_converges_to_batch_ranks(spark, sf01, dirs):
    from quarry.operators import wiki
    from quarry.operators.graph import pagerank_round, vertices_of, weighted_edges
    from quarry.sources.tables import read_table
    from pyspark.sql import functions as F
    add = stage(table_path(sf01, "wiki_dump"), dirs["src"], "captured_at", 3)
    add(3)
    out = jobs.incremental_pagerank_stream(spark, dirs["src"], dirs["table"], dirs["ck"],
                                           error=1e-6, max_files_per_trigger=1)
    pages = wiki.parse_pages(read_table(spark, sf01, "wiki_dump"))
    latest = pages.filter("well_formed").groupBy("title").agg(
        F.max_by("dump_line_id", F.struct("captured_at", "dump_line_id")).alias("dump_line_id"))
    edges = wiki.links(pages.join(latest, ["title", "dump_line_id"], "left_semi")).select("src", "dst")
    ranks = vertices_of(edges).withColumn("rank", F.lit(1.0))
    for _ in range(60):
        ranks = pagerank_round(weighted_edges(edges), ranks, vertices_of(edges)).checkpoint(eager=True)
    want = {r["page"]: r["rank"] for r in ranks.collect()}
    got = {r["page"]: r["rank"] for r in out.collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-3


def test_a_version_of_stop_words_replaces_the_terms_before_it(spark, tmp_path):
    src = str(tmp_path / "in")
    day = datetime.datetime(2024, 1, 1)
    for i, body in enumerate(("cat dog", "the of")):
        later = day + datetime.timedelta(days=i)
        (spark.createDataFrame([(i, "a.txt", body, later, later)], SCHEMAS["text_files"])
         .write.mode("append").parquet(src))
    got = jobs.index_upsert_stream(spark, src, str(tmp_path / "t"), str(tmp_path / "c"))
    assert got.count() == 0


def test_a_centre_without_points_stays(spark):
    clusters = spark.createDataFrame([(0, 0, [0.0, 0.0]), (1, 0, [9.0, 9.0])],
                                     "cluster_id int, n long, center array<double>")
    points = spark.createDataFrame([([1.0, 1.0],)], "features array<double>")
    got = {r["cluster_id"]: (r["n"], r["center"])
           for r in update_clusters(clusters, points, 2).collect()}
    assert got == {0: (1, [1.0, 1.0]), 1: (0, [9.0, 9.0])}


def test_saved_rounds_of_another_job_are_refused(spark, tmp_path):
    points = spark.createDataFrame([([float(i)],) for i in range(8)], "features array<double>")
    start = [(i, [float(i)]) for i in range(3)]
    store = RoundStore(spark, str(tmp_path / "s"))
    first = kmeans(points, start, 1, 1, store)
    kmeans(points, start, 3, 1, store)
    assert kmeans(points, start, 1, 1, store) == first
    with pytest.raises(ValueError, match="other parameters"):
        kmeans(points, start[:2], 3, 1, store)


def test_ranks_follow_changed_and_vanished_links(spark, dirs):
    """Revisions made up for the test: links move, vanish, come back, and an old revision arrives late."""
    def line(title, links):
        body = " ".join(f"[[{x}]]" for x in links)
        return f'&lttitle&gt{title}&lt/title&gt&lttext xml:space="preserve"&gt{body}&lt/text&gt'

    batches = [[("A", "BCC"), ("B", "A"), ("C", "C"), ("D", "ABE")],
               [("A", "D"), ("D", ""), ("F", "GA")],  # E and its rank vanish
               [("D", "E"), ("B", "AF"), ("F", "")],
               [("Z", "Z")]]
    day = datetime.datetime(2024, 1, 1)
    current, n = {}, 0
    os.makedirs(dirs["src"])
    for i, batch in enumerate(batches):
        rows = []
        for title, links in batch:
            n += 1
            rows.append((n, line(title, links), day + datetime.timedelta(days=n)))
            current[title] = links
        rows += [(100 + i, line("A", "XYZ"), day - datetime.timedelta(days=i)), (200 + i, "malformed", day)]
        if i == 0:
            current["A"] = "BCC"
        spark.createDataFrame(rows, SCHEMAS["wiki_dump"]).write.mode("append").parquet(dirs["src"])
        got = {r["page"]: r["rank"] for r in jobs.incremental_pagerank_stream(
            spark, dirs["src"], dirs["table"], dirs["ck"]).collect()}
        ranks = dict.fromkeys({x for t, links in current.items() for x in links + t * bool(links)}, 1.0)
        for _ in range(300):
            ranks = {v: 0.15 + 0.85 * sum(ranks[u] * links.count(v) / len(links)
                                          for u, links in current.items() if links) for v in ranks}
        assert got == pytest.approx(ranks, rel=1e-4)
