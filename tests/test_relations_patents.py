"""Relational and citation jobs on the sf0.01 tables, checked against the SQL beside them."""

import pytest

from quarry.operators.relational import changes
from quarry.plans import patents, relations
from tests.compare import assert_same, duck

CASES = [
    (relations.relation_select, relations.RELATION_SELECT_SQL),
    (relations.relation_project, relations.RELATION_PROJECT_SQL),
    (relations.relation_intersect, relations.RELATION_INTERSECT_SQL),
    (relations.relation_difference, relations.RELATION_DIFFERENCE_SQL),
    (relations.relation_natural_join, relations.RELATION_NATURAL_JOIN_SQL),
    (relations.roster_changes, relations.ROSTER_CHANGES_SQL),
    (patents.citation_lists, patents.CITATION_LISTS_SQL),
    (patents.citation_counts, patents.CITATION_COUNTS_SQL),
    (patents.citation_histogram, patents.CITATION_HISTOGRAM_SQL),
    (patents.patent_count_by_attribute, patents.PATENT_COUNT_BY_ATTRIBUTE_SQL),
    (patents.citation_counts_by_category, patents.CITATION_COUNTS_BY_CATEGORY_SQL),
    (patents.co_citation_pairs, patents.CO_CITATION_PAIRS_SQL),
    (patents.citation_pagerank, patents.CITATION_PAGERANK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)


def test_roster_changes_by_kind(spark):
    rows = [(1, "r1", "a", None), (1, "r2", "a", None), (2, "r1", "b", 3), (2, "r2", "B", None), (3, "r1", None, None),
            (4, "r2", "d", 1), (4, "r2", "d", 1), (5, "r3", "e", 1)]
    df = spark.createDataFrame(rows, "id int, roster string, name string, age int")
    got = sorted(map(tuple, changes(df, "id", "roster", "r1", "r2", ["name", "age"]).collect()))
    assert got == [(2, "changed", ["name", "age"]), (3, "removed", []), (4, "added", [])]
    assert changes(df.limit(0), "id", "roster", "r1", "r2", ["name"]).count() == 0
