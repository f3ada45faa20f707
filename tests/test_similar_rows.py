"""Close vectors and similar groups against a comparison of every pair; list pieces and rules on small rows."""

import math
import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest

from quarry.operators import citations, itemsets, rules, similar
from tests.compare import spark_rows


def close(rows, dim, radius):
    good = [(i, v) for i, v in rows if v is not None and len(v) == dim
            and all(x is not None and math.isfinite(x) for x in v)]
    return {(min(i, j), max(i, j)) for (i, v), (j, w) in combinations(good, 2)
            if round(math.dist(v, w), 9) <= radius}


@pytest.mark.parametrize("full", [4, 25, 1000])
def test_close_vectors_equal_brute_force(spark, full):
    rng = random.Random(full)
    # Whole and half numbers put many points exactly on borders and exactly a radius apart.
    rows = [(i, [rng.randint(-8, 8) / 2 for _ in range(3)]) for i in range(250)]
    rows += [(300 + i, [1.0, 1.0, 1.0]) for i in range(30)]
    rows += [(400, None), (401, [1.0]), (402, [1.0, None, 1.0]), (403, [math.nan, 0.0, 0.0]),
             (404, [math.inf, 0.0, 0.0]), (405, [1e300, 0.0, 0.0]), (406, [1e300, 0.0, 0.5])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    got = similar.pairs_within(df, "id", "v", 3, 1.0, full).collect()
    assert Counter((r["a"], r["b"]) for r in got) == Counter(close(rows, 3, 1.0))
    vectors = dict(rows)
    assert all(math.isclose(r["dist"], math.dist(vectors[r["a"]], vectors[r["b"]])) for r in got)


def test_close_vectors_of_nothing(spark):
    df = spark.createDataFrame([], "id long, v array<double>")
    assert similar.pairs_within(df, "id", "v", 3, 1.0).count() == 0


def test_close_vectors_save_no_copies_of_points(spark):
    rng = random.Random(8)
    rows = [(f"v{i}", [rng.gauss(0, 4) for _ in range(8)]) for i in range(400)]
    root = urlparse(spark.sparkContext.getCheckpointDir()).path
    saved = set(Path(root).rglob("*"))
    got = similar.pairs_within(spark.createDataFrame(rows, "id string, v array<double>"), "id", "v", 8, 6.0, 20)
    assert {(r["a"], r["b"]) for r in got.collect()} == close(rows, 8, 6.0)
    assert set(Path(root).rglob("*")) == saved


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(5)
    values = ["x", "X", "x ", None]
    asked = [tuple(rng.choice(values) for _ in range(3)) for _ in range(60)]
    known = [(*(rng.choice(values) for _ in range(3)), rng.choice("yn")) for _ in range(60)]
    want = Counter()
    groups = Counter(known)
    for p, n in Counter(asked).items():
        for (*q, answer), m in groups.items():
            dist = sum(a != b for a, b in zip(p, q))
            if dist <= 1:
                want[p, tuple(q), answer, dist, n, m] += 1
    cols = "a string, b string, c string"
    got = similar.similar_groups(spark.createDataFrame(asked, cols),
                                 spark.createDataFrame(known, cols + ", answer string"), ["a", "b", "c"], "answer")
    assert spark_rows(got) == want


def test_list_pieces_join_up(spark):
    pairs = [(7, c) for c in range(100, 0, -1)] + [(8, 1), (9, 5), (9, 3)]
    got = citations.list_pieces(spark.createDataFrame(pairs, "cited long, citing long"), "cited", "citing", 30)
    rows = {(r["cited"], r["piece"]): r["members"] for r in got.collect()}
    assert [len(rows[7, i]) for i in (1, 2, 3, 4)] == [30, 30, 30, 10]
    assert sum((rows[7, i] for i in (1, 2, 3, 4)), []) == list(range(1, 101))
    assert rows[8, 1] == [1] and rows[9, 1] == [3, 5] and len(rows) == 6


def test_rules_of_four_baskets(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, "a,b"), (3, "a"), (4, "c")], "basket_id long, items string")
    got = rules.association_rules(itemsets.basket_items(df)[0], 4, 0)
    assert spark_rows(got) == Counter([(("a",), "b", 2, 0.6666667, 1.333333), (("b",), "a", 2, 1.0, 1.333333)])


def test_rules_equal_brute_force(spark):
    rng = random.Random(2)
    baskets = [(i, sorted(rng.sample("abcdefg", rng.randint(0, 6)))) for i in range(80)]
    n = Counter(s for _, items in baskets for k in (1, 2, 3) for s in combinations(items, k))
    want = {}
    for items, count in n.items():
        if len(items) > 1 and count > 12:
            for c in items:
                rest = tuple(x for x in items if x != c)
                want[rest, c] = (count, count / n[rest], count / n[rest] * 80 / n[c,])
    got = rules.association_rules(spark.createDataFrame(baskets, "basket_id long, items array<string>"), 80, 12)
    found = {(tuple(r["antecedent"]), r["consequent"]): (r["n"], r["confidence"], r["lift"]) for r in got.collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)
