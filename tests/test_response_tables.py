"""Naive Bayes and decision-tree jobs on the sf0.01 tables, checked against SQL."""

import pytest

from quarry.plans import responses
from tests.compare import assert_same, duck

CASES = [
    (responses.bayes_count_model, responses.BAYES_COUNT_MODEL_SQL),
    (responses.bayes_scores, responses.BAYES_SCORES_SQL),
    (responses.naive_bayes_classify, responses.NAIVE_BAYES_CLASSIFY_SQL),
    (responses.smoothed_bayes_classify, responses.SMOOTHED_BAYES_CLASSIFY_SQL),
    (responses.tree_node_statistics, responses.TREE_NODE_STATISTICS_SQL),
    (responses.tree_split_scores, responses.TREE_SPLIT_SCORES_SQL),
    (responses.tree_leaf_labels, responses.TREE_LEAF_LABELS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)
