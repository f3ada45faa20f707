"""Basket jobs on the sf0.01 tables, checked against SQL."""

import pytest

from quarry.plans import baskets
from tests.compare import assert_same, duck

CASES = [
    (baskets.basket_items, baskets.BASKET_ITEMS_SQL),
    (baskets.basket_subsets, baskets.BASKET_SUBSETS_SQL),
    (baskets.frequent_itemsets, baskets.FREQUENT_ITEMSETS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)
