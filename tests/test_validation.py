"""Cross-validated predictions against each classifier trained and applied fold by fold."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.validation import cross_validate
from quarry.plans import responses


def plain_bayes(train, rows, attrs, classes, smooth):
    """The best class of each row, from plain counts."""
    n = Counter(label for _, label, _ in train)
    counts = Counter((label, a, v) for _, label, values in train for a, v in zip(attrs, values))
    domain = Counter(a for a, _ in {(a, v) for _, a, v in counts})
    out = []
    for _, label, values in rows:
        scores = []
        for c in classes:
            score = (n[c] + 1) / (len(train) + len(classes)) if smooth else n[c]
            for a, v in zip(attrs, values):
                score *= (counts[c, a, v] + 1) / (n[c] + domain[a]) if smooth else counts[c, a, v]
            scores.append(score)
        out.append((label, classes[scores.index(max(scores))]))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_classifiers_trained_fold_by_fold(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {}
    for method, answer, prediction, n in responses.classifier_cross_validation(spark, data_dir).collect():
        got.setdefault(method, Counter())[answer, prediction] = n
    df = responses._responses(spark, data_dir)
    rows = [(r["response_id"] % 5, r["answer"], tuple(r[a] for a in responses.ATTRS)) for r in df.collect() if r["answer"]]
    for method in ("counts", "smoothed"):
        want = Counter()
        for f in range(5):
            want += plain_bayes([r for r in rows if r[0] != f], [r for r in rows if r[0] == f],
                                responses.ATTRS, responses.CLASSES, method == "smoothed")
        assert got[method] == want
    want = Counter()
    for f in range(5):
        own = F.col("response_id") % 5 == f
        masked = df.where("answer is not null").withColumn("answer", F.when(~own, F.col("answer")))
        masked.write.parquet(str(tmp_path / f"{f}" / "responses.parquet"))
        predicted = responses.tree_apply_rules(spark, str(tmp_path / f"{f}")).join(df, "response_id")
        want += Counter(map(tuple, predicted.select("answer", "prediction").collect()))
    assert got["tree"] == want


def test_without_labelled_rows_there_is_no_result(spark):
    df = spark.createDataFrame([(1, "a", None)], "id int, x string, y string")
    assert cross_validate(df, "y", ["x"], F.col("id") % 2, 2, ["p", "q"]).collect() == []
