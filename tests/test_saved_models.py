"""Exact Bayes scores, rules and link lists read from text, and complete matrix products."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.operators import bayes, linalg, tree
from quarry.plans import responses, wiki
from quarry.sources.files import read_ranked_lists, write_lines, write_ranked_lists
from tests.compare import spark_rows


def test_products_of_any_length_are_exact(spark):
    rng = random.Random(1)
    rows = [[rng.choice([0, 1, 10**9, 10**18, 2**63 - 1, rng.randrange(2**63)]) for _ in range(7)]
            for _ in range(200)]
    df = spark.createDataFrame([(r,) for r in rows], "f array<long>")
    for factors, digits in df.select("f", bayes.exact_product(F.col("f"))).collect():
        product = 1
        for f in factors:
            product *= f
        assert len(digits) == 8 and sum(d * 10**(18 * i) for i, d in enumerate(reversed(digits))) == product


@pytest.mark.parametrize("size", [10**5, 10**12])
def test_close_scores_are_told_apart(spark, size):
    """With four factors the products have 20 and 48 digits and differ in the last half of them."""
    counts = {"a": [size, size + 1, size - 1, size], "b": [size] * 4, "c": [size] * 4}
    model = [(c, None, None, n[0]) for c, n in counts.items()]
    model += [(c, f"x{i}", "v", n[i]) for c, n in counts.items() for i in (1, 2, 3)]
    model = spark.createDataFrame(model, "label string, attr string, value string, n long")
    rows = spark.createDataFrame([(1, "v", "v", "v"), (2, "v", "v", None)], "id int, x1 string, x2 string, x3 string")
    got = bayes.bayes_predict(rows, model, ["x1", "x2", "x3"], ["a", "c", "b"], "id").collect()
    assert {r["id"]: r["label"] for r in got} == {1: "c", 2: "a"}  # all scores of row 2 are 0
    assert bayes.classes_of(model) == ["a", "b", "c"]


def test_bayes_job_over_other_columns(spark, tmp_path):
    train = [("hot", "dry", "yes"), ("hot", "dry", "yes"), ("cold", "wet", "no"), ("cold", "dry", "no")]
    spark.createDataFrame(train, "heat string, air string, play string").write.parquet(str(tmp_path / "train"))
    spark.createDataFrame([(5, "hot", "dry"), (6, "cold", "wet")], "day int, heat string, air string").write.parquet(
        str(tmp_path / "test"))
    responses.run_naive_bayes(spark, None, str(tmp_path / "train"), str(tmp_path / "test"), str(tmp_path / "out"),
                              str(tmp_path / "model"), "day", "play", ["heat", "air"])
    assert {r[0] for r in spark.read.text(str(tmp_path / "out")).collect()} == {"5\tyes", "6\tno"}


def test_rules_hold_in_any_order(spark, tmp_path):
    lines = ["2,x:one", "1,a&2,y:two", "3, b ,c:d :three", "2,y&1,b:four", ""]
    df = spark.createDataFrame([(1, "a", "x", None), (2, "a", "y", "q"), (3, "b", "y", None), (4, None, "y", "q"),
                                (5, None, None, " b ,c:d "), (6, "A", "y", "b ,c:d")], "id int, p string, q string, r string")
    for n, order in enumerate((lines, lines[::-1])):
        path = str(tmp_path / str(n))
        write_lines(spark.createDataFrame([(x,) for x in order], "value string"), path)
        rules = tree.parse_rules(spark.read.text(path).withColumnRenamed("value", "line"), ["p", "q", "r"])
        got = tree.match_rules(df, rules, ["p", "q", "r"])
        assert got.columns == ["id", "p", "q", "r", "prediction"]
        assert {r["id"]: r["prediction"] for r in got.collect()} == {
            1: "one", 2: "two", 3: "four", 4: None, 5: "three", 6: None}
    for bad in ("4,x:y", "0,x:y", "x:y", "1,a"):
        with pytest.raises(PySparkException, match="not a rule"):
            tree.parse_rules(spark.createDataFrame([(bad,)], "line string"), ["p", "q", "r"]).collect()
    assert tree.match_rules(df, rules.limit(0), ["p"]).where("prediction is null").count() == 6


def test_link_lists_keep_their_names_and_ranks(spark, tmp_path):
    rows = [("tab\there", 0.1 + 0.2, ["line\nend", "a,b", "back\\slash", "\\t", "tab\there"]), ("line\nend", 1e-17, []),
            ("a,b", 1 / 3, ["a,b"] * 2), ("back\\slash", 2.0, []), ("\\t", 5.0, []), ("", 1.5, ["\r\n"]), ("\r\n", 1.0, [])]
    lists = spark.createDataFrame(rows, "page string, rank double, links array<string>")
    write_ranked_lists(lists, str(tmp_path / "lists"))
    assert {(r[0], r[1], tuple(r[2])) for r in read_ranked_lists(spark, str(tmp_path / "lists")).collect()} == {
        (page, rank, tuple(links)) for page, rank, links in rows}
    # Two runs of one round, with a file between them, equal two rounds without a break.
    for a, b, n in (("lists", "one", 1), ("one", "again", 1), ("lists", "two", 2)):
        wiki.run_pagerank_resume(spark, str(tmp_path / a), str(tmp_path / b), n, str(tmp_path / f"state-{b}"))
    again, two = ({r["page"]: r["rank"] for r in read_ranked_lists(spark, str(tmp_path / x)).collect()}
                  for x in ("again", "two"))
    assert again == pytest.approx(two, rel=1e-14) and len(two) == 7


def test_full_product_has_every_cell(spark, monkeypatch):
    monkeypatch.setattr(linalg, "BLOCK_PRODUCTS", 2)
    m = spark.createDataFrame([(1, 1, 2), (2, 2, 3), (2, 2, 3)], "i long, j long, v long")
    n = spark.createDataFrame([(1, j, 5) for j in range(1, 8)] + [(9, 9, 1)], "i long, j long, v long")
    want = {(1, j, 10 if j < 8 else 0) for j in (*range(1, 8), 9)} | {(2, j, 0) for j in (*range(1, 8), 9)}
    assert spark_rows(linalg.matmul_full(m, n)) == Counter(want)
    assert linalg.matmul_full(m, n.limit(0)).count() == 0
