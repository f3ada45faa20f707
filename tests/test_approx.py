"""Approximate jobs on the sf0.01 tables, checked against their error bounds using exact answers."""

import bisect

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import knn
from quarry.plans import patents, text, vectors
from quarry.session import scratch_path
from quarry.sources.store import RoundStore
from tests.compare import duck

TERMS_SQL = r"""
SELECT regexp_replace(regexp_replace(path, '^corpus/', ''), '/[^/]*$', '') AS folder,
       count(DISTINCT t) AS n
FROM (SELECT path, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS t FROM text_files)
GROUP BY 1
"""

COUNTS_SQL = "SELECT cited, count(DISTINCT citing) AS c FROM citations GROUP BY cited"
WORDS_SQL = r"""
SELECT word, count(*) AS c FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word
FROM text_files) GROUP BY word
"""


def test_distinct_terms_within_five_percent(spark, sf01):
    exact = dict(duck(sf01).execute(TERMS_SQL).fetchall())
    got = {r["folder"]: r["distinct_terms"] for r in text.approx_distinct_terms(spark, sf01).collect()}
    folders = {r[0] for r in duck(sf01).execute(
        "SELECT DISTINCT regexp_replace(regexp_replace(path, '^corpus/', ''), '/[^/]*$', '') FROM text_files"
    ).fetchall()}
    assert set(got) == folders
    for f, v in got.items():
        want = exact.get(f, 0)
        assert (v == 0) if want == 0 else abs(v - want) <= 0.05 * want


def test_top_words_bounds(spark, sf01):
    exact = dict(duck(sf01).execute(WORDS_SQL).fetchall())
    total = sum(exact.values())
    got = text.approx_top_words(spark, sf01).collect()
    assert len(got) <= 100 and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    tenth = sorted(exact.values(), reverse=True)[99]
    words = {r["word"] for r in got}
    for r in got:
        assert abs(r["n"] - exact[r["word"]]) <= 0.001 * total
        assert exact[r["word"]] >= 0.001 * total
    assert all(w in words for w, c in exact.items() if c > tenth + 0.002 * total)


def test_heavy_cited_and_quantiles(spark, sf01):
    con = duck(sf01)
    c = dict(con.execute(COUNTS_SQL).fetchall())
    P = sum(c.values())
    got = {r["cited"]: r["n"] for r in patents.approx_heavy_cited(spark, sf01).collect()}
    assert all(x in got for x, v in c.items() if v >= 0.0011 * P)
    assert all(c[x] >= 0.0009 * P and abs(n - c[x]) <= 0.0001 * P for x, n in got.items())
    values = sorted(c.values())
    N = len(values)
    for r in patents.approx_citation_quantiles(spark, sf01).collect():
        lo, hi = bisect.bisect_left(values, r["value"]), bisect.bisect_right(values, r["value"]) - 1
        target = r["q"] * N
        assert hi >= target - 0.001 * N - 1 and lo <= target + 0.001 * N


def test_approximate_neighbours_recall(spark, sf01):
    exact = {}
    for r in vectors.nearest_neighbors(spark, sf01).collect():
        exact.setdefault(r["vec_id"], []).append((r["rank"], r["train_id"], r["dist"]))
    got = {}
    for r in vectors.approx_nearest_neighbors(spark, sf01).collect():
        got.setdefault(r["vec_id"], set()).add(r["train_id"])
    recalls = []
    for q, rows in exact.items():
        kth = max(d for _, _, d in rows)
        assert len(got[q]) == len(rows)
        hits = sum(1 for _, t, _ in rows if t in got[q])
        recalls.append(hits / len(rows))
    assert sum(recalls) / len(recalls) >= 0.9


def test_approximate_neighbours_save_two_passes_however_far(spark):
    rng = np.random.default_rng(4)
    pts = rng.uniform(0, 100, size=(2000, 8)).round(2)
    rows = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(pts)],
                                 "tid long, features array<double>, label int")
    q = rows.where("tid % 20 = 0").select(F.col("tid").alias("qid"), "features")
    saved = []

    class Store(RoundStore):
        def save(self, n, df, part="state"):
            saved.append(n)
            return super().save(n, df, part)

    nn = knn.nearest_neighbors(q, rows, 5, Store(spark, scratch_path(spark, "ann-test")), exact=False, per_cell=20)
    found = {}
    for r in nn.collect():
        found.setdefault(r["qid"], set()).add(r["tid"])
    hits = sum(len(found[i] & set(np.argsort(((pts - pts[i]) ** 2).sum(axis=1))[:5].tolist())) for i in found)
    assert len(found) == 100 and hits >= 0.9 * 500
    assert max(saved) == 2
