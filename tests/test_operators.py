"""Operators on small tables built in the tests, including odd rows (nulls, repeats, edge text)."""

import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import citations, graph, hmm, itemsets, knn, linalg, relational
from quarry.operators import text as T
from quarry.operators import wiki
from quarry.operators.ordering import exclusive_running_max, with_global_position
from quarry.session import scratch_path
from quarry.sources.store import RoundStore


def docs(spark, *texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "file_id long, body string")


def as_dict(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_word_count_keeps_case_and_punctuation(spark):
    out = as_dict(T.word_count(docs(spark, "A a a.", None, "", "x\x0by\ty")), "word", "n")
    assert out == {"A": 1, "a": 1, "a.": 1, "x\x0by": 1, "y": 1}


def test_field_count_lines_and_empty_fields(spark):
    out = as_dict(T.field_count(docs(spark, "a,,a,", "x\r\ny\rz\n", "", "\n", None)), "field", "n")
    assert out == {"a": 2, "": 3, "x": 1, "y": 1, "z": 1}


def test_inverted_index_and_export(spark):
    idx = T.inverted_index(docs(spark, "Ox ox", "ox!", "Für the"))
    rows = {r["term"]: r for r in idx.collect()}
    assert [(p["doc"], p["tf"]) for p in rows["ox"]["postings"]] == [(1, 2), (2, 1)]
    assert rows["ox"]["total"] == 3
    assert set(rows) == {"ox", "f", "r"}
    lines = as_dict(T.posting_lines(idx), "term", "line")
    assert lines["ox"] == "ox\t<1,2>;<2,1>;<total,3>."


def test_terms_keep_positions_of_removed_stop_words(spark):
    out = [(r["pos"], r["term"]) for r in T.terms(docs(spark, "The cat of the hat")).orderBy("pos").collect()]
    assert out == [(1, "cat"), (4, "hat")]


def test_line_offsets_count_bytes_and_cr(spark):
    d = docs(spark, "é a\r\nb c\nd", "x\n", "", None, "p\rq\n\nr")
    out = sorted((r["doc_id"], r["offset"], r["line"]) for r in T.line_offsets(d).collect())
    assert out == [(1, 0, "é a"), (1, 6, "b c"), (1, 10, "d"), (2, 0, "x"),
                   (5, 0, "p\rq"), (5, 4, ""), (5, 5, "r")]


def test_file_lines_strip_cr_before_lf_only(spark):
    d = spark.createDataFrame([(1, "c/d/f.txt", "a\r\nb\r"), (2, "g.TXT", "\n")],
                              "file_id long, path string, body string")
    out = sorted(tuple(r) for r in T.file_lines(d).collect())
    assert out == [(1, "f.txt", 0, "a"), (1, "f.txt", 1, "b\r"), (2, "g.TXT", 0, "")]


def test_positional_index_uses_line_offsets(spark):
    out = {r["word"]: [(p["doc"], p["offset"]) for p in r["postings"]]
           for r in T.positional_index(docs(spark, "é a\r\nb c\nd a")).collect()}
    assert out == {"é": [(1, 0)], "a": [(1, 0), (1, 10)], "b": [(1, 6)], "c": [(1, 6)], "d": [(1, 10)]}


def test_cooccurrence_window(spark):
    out = {(r["a"], r["b"]): r["n"] for r in T.cooccurrence(docs(spark, "a b a", "z", None), 3).collect()}
    assert out == {("a", "b"): 2, ("a", "a"): 1}


def test_cooccurrence_matches_brute_force(spark):
    texts = ["x y z x y", "q", "a a a a", "m n\nm o p m"]
    want = {}
    for t in texts:
        tok = t.split()
        for i, j in itertools.combinations(range(len(tok)), 2):
            if j - i < 4:
                key = tuple(sorted((tok[i], tok[j])))
                want[key] = want.get(key, 0) + 1
    got = {(r["a"], r["b"]): r["n"] for r in T.cooccurrence(docs(spark, *texts), 4).collect()}
    assert got == want


def test_relational_set_operations_treat_nulls_as_equal(spark):
    schema = "id int, name string"
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "y"), (3, None)], schema)
    b = spark.createDataFrame([(1, "x"), (3, None)], schema)
    assert sorted(tuple(r) for r in relational.difference(a, b).collect()) == [(2, "y")]
    assert sorted([tuple(r) for r in relational.intersect(a, b).collect()], key=str) == [(1, "x"), (3, None)]
    assert relational.select_rows(a, 0, 1).count() == 2
    assert relational.project(a, ["id"]).count() == 3


def test_matmul_small_and_identity(spark):
    cells = "i long, j long, v long"
    m = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 4), (2, 2, 4)], cells)
    n = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (2, 1, 7), (2, 2, 8)], cells)
    got = {(r["i"], r["j"]): r["v"] for r in linalg.matmul(m, n).collect()}
    assert got == {(1, 1): 19, (1, 2): 22, (2, 1): 43, (2, 2): 50}
    eye = spark.createDataFrame([(1, 1, 1), (2, 2, 1)], cells)
    assert {(r["i"], r["j"]): r["v"] for r in linalg.matmul(m, eye).collect()} == {
        (1, 1): 1, (1, 2): 2, (2, 1): 3, (2, 2): 4}


def test_matmul_shuffles_no_products(spark, monkeypatch):
    monkeypatch.setattr(linalg, "BLOCK_PRODUCTS", 100)
    m = spark.range(600).selectExpr("id div 20 AS i", "id % 20 AS j", "id % 7 - 3 AS v")
    n = spark.range(600).selectExpr("id % 20 AS i", "id div 20 AS j", "id % 5 - 2 AS v")
    product = linalg.matmul(m.union(m), n)
    a = np.array([x % 7 - 3 for x in range(600)]).reshape(30, 20)
    b = np.array([x % 5 - 2 for x in range(600)]).reshape(30, 20).T
    assert {(r["i"], r["j"]): r["v"] for r in product.collect()} == dict(np.ndenumerate(a @ b))
    plan = product._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.index("Exchange") > plan.index("Generate explode(right"), "products are shuffled"


def test_full_grid_adds_zeros_to_a_product_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(linalg, "BLOCK_PRODUCTS", 100)
    m = spark.range(600).selectExpr("id div 20 AS i", "id % 20 AS j", "1 AS v").union(
        spark.createDataFrame([(99, 77, 5)], "i long, j long, v int"))
    n = spark.range(600).selectExpr("id % 20 AS i", "id div 20 AS j", "2 AS v")
    product = linalg.matmul_full(m, n)
    assert product._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0, "zeros are joined"
    want = {(i, j): 40 if i < 30 else 0 for i in [*range(30), 99] for j in range(30)}
    assert {(r["i"], r["j"]): r["v"] for r in product.collect()} == want


def test_matmul_rejects_conflicting_cells(spark):
    cells = "i long, j long, v long"
    m = spark.createDataFrame([(1, 1, 1), (1, 1, 2)], cells)
    with pytest.raises(Exception):
        linalg.matmul(m, m).collect()


def test_wiki_link_rules(spark):
    line = ("&lttitle&gtA, b&lt/title&gt &lttext xml:space=\"preserve\"&gt"
            "[[B c]] [D] [[E#s]] [[File:x]] [[#top]] [[F|g]] [[H|i#j]] [[a,b]] [x&amp;y]&lt/text&gt")
    # A made-up page line, plus a deliberately broken one (missing closing markers).
    df = spark.createDataFrame([(1, line), (2, "&lttitle&gtbroken")], "dump_line_id long, line string")
    pages = wiki.parse_pages(df)
    assert [r["title"] for r in pages.filter("well_formed").collect()] == ["A_ b"]
    got = [r["dst"] for r in wiki.links(pages).orderBy("pos").collect()]
    assert got == ["B_c", "D", "E", "F", "H|i"]


def test_pagerank_round_example(spark):
    e = spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "C"), ("C", "A")], "src string, dst string")
    ranks = graph.vertices_of(e).withColumn("rank", F.lit(1.0))
    got = as_dict(graph.pagerank_round(graph.weighted_edges(e), ranks, graph.vertices_of(e)), "page", "rank")
    assert got == pytest.approx({"A": 1.0, "B": 0.575, "C": 1.425})


def test_pagerank_resumes_from_saved_rounds(spark):
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2), (4, 3)], "src long, dst long")
    base = scratch_path(spark, "pr-test")
    graph.pagerank(e, 3, RoundStore(spark, base))
    resumed = as_dict(graph.pagerank(e, 6, RoundStore(spark, base)), "page", "rank")
    fresh = as_dict(graph.pagerank(e, 6, RoundStore(spark, scratch_path(spark, "pr-test"))), "page", "rank")
    assert resumed == pytest.approx(fresh)


FRIENDS = {100: [200, 300, 400, 500], 200: [100, 300, 400], 300: [100, 200, 400, 500],
           400: [100, 200, 300], 500: [100, 300], 600: [100]}


def test_citation_statistics(spark):
    c = spark.createDataFrame([(1, 3), (2, 3), (1, 2), (1, 3)], "citing long, cited long")
    counts = citations.citation_counts(c)
    assert as_dict(counts, "cited", "n") == {3: 2, 2: 1}
    assert as_dict(citations.citation_histogram(counts), "n", "patents") == {1: 1, 2: 1}
    assert {(r["a"], r["b"]): r["n"] for r in citations.co_citation_pairs(c).collect()} == {(2, 3): 1}


def test_knn_grid_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.uniform(0, 20, size=(300, 3)), 0)
    pts[50] = pts[51]
    train = spark.createDataFrame([(i, [float(x) for x in p], int(i % 4)) for i, p in enumerate(pts[:240])],
                                  "tid long, features array<double>, label int")
    q = spark.createDataFrame([(1000 + i, [float(x) for x in p]) for i, p in enumerate(pts[240:])],
                              "qid long, features array<double>")
    got = knn.nearest_neighbors(q, train, 5, RoundStore(spark, scratch_path(spark, "knn-test")),
                                per_cell=4)
    got = {(r["qid"], r["rank"]): (r["tid"], r["dist"]) for r in got.collect()}
    for i, p in enumerate(pts[240:]):
        d = [(math.dist(p, t), j) for j, t in enumerate(pts[:240])]
        for rank, (dist, j) in enumerate(sorted(d)[:5], start=1):
            assert got[(1000 + i, rank)][0] == j
            assert got[(1000 + i, rank)][1] == pytest.approx(dist)


def test_knn_vote_on_sample_training_set(spark):
    rows = [([1.0, 2.0, 3.0], 1), ([1.0, 2.1, 3.1], 1), ([0.9, 2.2, 2.9], 1), ([3.4, 6.7, 8.9], 2),
            ([3.0, 7.0, 8.7], 2), ([3.3, 6.9, 8.8], 2), ([2.5, 3.3, 10.0], 3), ([2.4, 2.9, 8.0], 3)]
    train = spark.createDataFrame([(i, f, lab) for i, (f, lab) in enumerate(rows)],
                                  "tid long, features array<double>, label int")
    q = spark.createDataFrame([(1, [1.0, 2.1, 3.0]), (2, [2.4, 3.0, 9.0])], "qid long, features array<double>")

    def vote(k):
        nn = knn.nearest_neighbors(q, train, k, RoundStore(spark, scratch_path(spark, "knn-vote")))
        return as_dict(knn.majority_vote(nn), "qid", "label")
    assert vote(3) == {1: 1, 2: 3}
    assert vote(5) == {1: 1, 2: 2}


ITEM_BASKETS = ["1,2,3,4", "1,2,4,6,7", "2,3,4,5", "1,2,4,5", "2,4,5,6", "3,6,1,2", "4,3,1",
                "6,4,3", "3,6,1", "1,7,2", "3,5,2", "1,6,2"]


def test_frequent_pairs_sample(spark):
    raw = spark.createDataFrame([(i, s) for i, s in enumerate(ITEM_BASKETS)] + [(98, None), (99, " , ")],
                                "basket_id long, items string")
    good, bad = itemsets.basket_items(raw)
    assert bad.count() == 2
    assert itemsets.basket_subsets(good, 2).count() == 58
    got = {tuple(r["itemset"]): r["n"] for r in itemsets.frequent_itemsets(good, 2, 2).collect()}
    assert got == {("1", "2"): 6, ("2", "4"): 5, ("1", "3"): 4, ("1", "4"): 4, ("1", "6"): 4,
                   ("2", "3"): 4, ("2", "5"): 4, ("2", "6"): 4, ("3", "4"): 4, ("3", "6"): 3,
                   ("4", "5"): 3, ("4", "6"): 3}
    fp = {tuple(r["itemset"]): r["n"] for r in itemsets.frequent_itemsets_fpgrowth(good, 2, 2).collect()}
    assert fp == got
    triples = itemsets.basket_subsets(good, 3).count()
    assert triples == sum(math.comb(len(set(s.split(","))), 3) for s in ITEM_BASKETS)


def test_global_position_and_running_max(spark):
    rng = np.random.default_rng(5)
    vals = [(int(i), float(v)) for i, v in enumerate(rng.normal(size=200))]
    df = spark.createDataFrame(vals, "k long, v double")
    pos = {r["k"]: r["position"] for r in
           with_global_position(df, [F.col("v").desc(), F.col("k")], partitions=7).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(vals, key=lambda x: (-x[1], x[0])))}
    assert pos == want
    steps = spark.createDataFrame([(i // 3, float(v)) for i, (_, v) in enumerate(vals)], "t long, v double")
    got = {r["t"]: r["m"] for r in exclusive_running_max(steps, "t", "v", "m", partitions=5)
           .select("t", "m").distinct().collect()}
    seen, want = None, {}
    by_t = {}
    for i, (_, v) in enumerate(vals):
        by_t.setdefault(i // 3, []).append(v)
    for t in sorted(by_t):
        want[t] = seen
        seen = max(by_t[t]) if seen is None else max(seen, max(by_t[t]))
    assert got == want


def test_pair_distances_and_ranking(spark):
    from quarry.operators.graph import ranked_pages
    from quarry.operators.vectors import pair_distances
    a = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0])], "a_id long, features array<double>")
    b = spark.createDataFrame([(7, [3.0, 0.0])], "b_id long, features array<double>")
    pairs = spark.createDataFrame([(1, 7), (2, 7)], "a_id long, b_id long")
    got = {r["a_id"]: r["dist"] for r in pair_distances(pairs, a, b).collect()}
    assert got == pytest.approx({1: 3.0, 2: 4.0})
    ca = spark.createDataFrame([(1, ["x", None, "z"])], "a_id long, features array<string>")
    cb = spark.createDataFrame([(7, ["x", None, "y"])], "b_id long, features array<string>")
    assert pair_distances(pairs.filter("a_id = 1"), ca, cb, "hamming").first()["dist"] == 1
    r = spark.createDataFrame([("p", 1.0), ("q", 2.0), ("a", 1.0)], "page string, rank double")
    assert [(x["page"], x["position"]) for x in ranked_pages(r, 2).collect()] == [("q", 1), ("a", 2)]
    assert sorted((x["page"], x["position"]) for x in ranked_pages(r).collect()) == [("a", 2), ("p", 3), ("q", 1)]


def test_knn_exact_on_a_crowded_cluster(spark):
    rng = np.random.default_rng(8)
    spread = rng.uniform(0, 100, size=(200, 4))
    crowd = 50 + rng.normal(0, 0.01, size=(100, 4))
    crowd[:10] = crowd[0]
    pts = np.round(np.vstack([spread, crowd]), 4)
    train = spark.createDataFrame([(i, [float(x) for x in p], 0) for i, p in enumerate(pts)],
                                  "tid long, features array<double>, label int")
    qs = np.vstack([pts[::37] + 0.001, [[50.0, 50.0, 50.0, 50.0]]])
    q = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(qs)],
                              "qid long, features array<double>")
    got = knn.nearest_neighbors(q, train, 5, RoundStore(spark, scratch_path(spark, "knn-crowd")), per_cell=4)
    got = {(r["qid"], r["rank"]): r["tid"] for r in got.collect()}
    for i, p in enumerate(qs):
        d = sorted((math.dist(p, t), j) for j, t in enumerate(pts))
        assert [got[(i, r)] for r in range(1, 6)] == [j for _, j in d[:5]]


def test_knn_of_far_queries_builds_no_larger_plan(spark, monkeypatch):
    rng = np.random.default_rng(5)
    pts = np.round(rng.uniform(0, 9, size=(2000, 6)), 3)
    train = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(pts)],
                                  "tid long, features array<double>, label int")
    qs = [[40.0] * 6, [40.0] * 6, [float("nan")] * 6, [4.5] * 6]
    q = spark.createDataFrame(list(enumerate(qs)), "qid long, features array<double>")
    made, lit = [], F.lit
    monkeypatch.setattr(knn.F, "lit", lambda v: made.append(v) or lit(v))
    got = knn.nearest_neighbors(q, train, 3, RoundStore(spark, scratch_path(spark, "knn-far")), per_cell=1)
    got = {(r["qid"], r["rank"]): r["tid"] for r in got.collect()}
    assert len(made) < 1000
    for i, p in enumerate(qs):
        d = sorted((0.0 if math.isnan(p[0]) else math.dist(p, t), j) for j, t in enumerate(pts))
        assert [got[(i, r)] for r in (1, 2, 3)] == [j for _, j in d[:3]]


def test_knn_votes_of_far_queries_build_no_larger_plan(spark, monkeypatch):
    train = spark.range(3000).select(F.col("id").alias("tid"), F.array(*[
        F.rand(i) * 9 for i in range(5)]).alias("features"), F.when(F.col("id") < 3000, 2).alias("label"))
    q = spark.createDataFrame([(1, [50.0] * 5), (2, [-50.0] * 5)], "qid long, features array<double>")
    made, lit = [], F.lit
    monkeypatch.setattr(knn.F, "lit", lambda v: made.append(v) or lit(v))
    nn = knn.nearest_neighbors(q, train, 5, RoundStore(spark, scratch_path(spark, "knn-far-vote")), per_cell=1)
    assert as_dict(knn.majority_vote(nn), "qid", "label") == {1: 2, 2: 2}
    assert len(made) < 1000


def test_short_sequences_are_decoded_in_one_pass(spark, monkeypatch):
    model = hmm.HmmModel(np.array([0.5, 0.5]), np.array([[0.9, 0.1], [0.1, 0.9]]), np.array([[0.9, 0.1], [0.1, 0.9]]))
    steps = spark.createDataFrame([(s, t, int(t >= 3), None) for s in (1, 2) for t in range(6)],
                                  "seq_id long, t int, symbol int, state int")
    passes, run = [], hmm._run_pieces
    monkeypatch.setattr(hmm, "_run_pieces", lambda *a: passes.append(1) or run(*a))
    got = {(r["seq_id"], r["t"]): r["state"] for r in hmm.decode(hmm.pieces(steps, 2, 2), model).collect()}
    assert got == {(s, t): int(t >= 3) for s in (1, 2) for t in range(6)}
    assert len(passes) == 1


def test_round_store_without_a_local_jvm(spark):
    store = RoundStore(spark, scratch_path(spark, "store-test"))
    store._fs = None
    assert store.last_round() is None
    store.save_rows(1, [{"a": 1, "b": [0.5, None]}, {"a": 2, "b": []}])
    store.commit(1)
    assert store.last_round() == 1
    assert store.load_rows(1) == [{"a": 1, "b": [0.5, None]}, {"a": 2, "b": []}]
    fs_store = RoundStore(spark, scratch_path(spark, "store-test"))
    fs_store.save_rows(3, [{"x": "é"}])
    fs_store.commit(3)
    assert RoundStore(spark, fs_store.base).last_round() == 3
    assert fs_store.load_rows(3) == [{"x": "é"}]


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d


class _Session:
    """A stand-in session without a configured checkpoint folder."""

    def __init__(self, master):
        self.conf, self.sparkContext = _Conf(), _Context(master)


def test_checkpoint_root_without_a_configured_folder():
    from quarry.session import checkpoint_root
    local = _Session("local[4]")
    root = checkpoint_root(local)
    assert local.sparkContext.dir == root and os.path.isdir(root)
    assert checkpoint_root(local) == root
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_set_operations_by_tag_match_the_join_forms(spark):
    schema = "id int, name string, tag string"
    df = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (2, "y", "a"), (3, None, "a"), (3, None, "b"),
                                (1, "x", "c"), (4, "z", "b")], schema)
    a, b, c = (df.filter(F.col("tag") == t).select("id", "name") for t in "abc")
    got = sorted(map(tuple, relational.set_op_by_tag(df, ["id", "name"], "tag", ["a", "b"]).collect()), key=str)
    assert got == sorted(map(tuple, relational.intersect(a, b).collect()), key=str)
    got = sorted(map(tuple, relational.set_op_by_tag(df, ["id", "name"], "tag", ["a"], ["b", "c"]).collect()), key=str)
    assert got == sorted(map(tuple, relational.difference(a, b, c).collect()), key=str) == [(2, "y")]
    got = sorted(map(tuple, relational.set_op_by_tag(df, ["id", "name"], "tag", ["a"], None).collect()), key=str)
    assert got == [(2, "y")]


def test_wiki_page_marker_order(spark):
    # Page lines made up for the test, several of them deliberately malformed.
    lines = [
        (1, "&lttitle&gtA&lt/title&gt x &lttext xml:space=\"p\"&gtbody&lt/text&gt tail&lt/text&gt"),
        (2, "&lt/title&gt&lttitle&gtB &lttext xml:space=\"p\"&gtbody&lt/text&gt"),
        (3, "&lttitle&gtC&lt/title&gt &lt/text&gt&lttext xml:space=\"p\"&gtbody"),
        (4, "&lt/text&gt&lttitle&gtD, e&lt/title&gt&lttext xml:space=\"p\"&gtq&lt/text&gt"),
        (5, "&lttitle&gt&lt/title&gt&lttext xml:space&lt/text&gt"),
    ]
    df = spark.createDataFrame(lines, "dump_line_id long, line string")
    got = {r["dump_line_id"]: (r["title"], r["body"]) for r in wiki.parse_pages(df).filter("well_formed").collect()}
    assert got == {1: ("A", '="p"&gtbody'), 4: ("D_ e", '="p"&gtq'), 5: ("", "")}


def _citations_and_patents(spark):
    cites = spark.range(600).selectExpr("id % 97 AS citing", "id * id % 89 AS cited").union(
        spark.range(50).selectExpr("id % 97 AS citing", "id * id % 89 AS cited"))
    patents = spark.range(90).selectExpr("id AS patent_id", "1970 + id % 4 AS grant_year", "id % 3 AS category")
    return cites, patents, {(r[0], r[1]) for r in cites.collect()}


def test_citation_counts_deal_tasks_by_rows(spark, monkeypatch):
    monkeypatch.setattr(citations, "ROWS_PER_TASK", 50)
    cites, patents, pairs = _citations_and_patents(spark)
    got = citations.counts_by_year_and_category(cites, patents)
    want = Counter((1970 + a % 4, b % 3) for a, b in pairs if a < 90 and b < 90)
    assert {(r["grant_year"], r["category"]): r["n"] for r in got.collect()} == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(grant_year#\d+L?, cited#\d+L?, 13\), REPARTITION_BY_NUM", plan)


def test_co_citation_deals_tasks_by_pairs(spark, monkeypatch):
    monkeypatch.setattr(citations, "ROWS_PER_TASK", 50)
    cites, _, pairs = _citations_and_patents(spark)
    cited_by = {}
    for a, b in pairs:
        cited_by.setdefault(a, set()).add(b)
    want = Counter(p for group in cited_by.values() for p in itertools.combinations(sorted(group), 2))
    got = citations.co_citation_pairs(cites)
    assert {(r["a"], r["b"]): r["n"] for r in got.collect()} == want
    assert got.rdd.getNumPartitions() == math.ceil(want.total() / 50)


def test_nearest_neighbours_are_not_broadcast(spark):
    rows = spark.range(60).selectExpr("id AS tid", "array(double(id % 5), double(id % 3)) AS features", "0 AS label")
    store = RoundStore(spark, scratch_path(spark, "knn"), fresh=True)
    got = knn.nearest_neighbors(rows.selectExpr("tid AS qid", "features"), rows, 2, store)
    assert got.count() == 120
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
