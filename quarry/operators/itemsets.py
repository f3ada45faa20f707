"""Frequent itemsets of a fixed size over baskets.

Subsets are generated inside each basket with higher-order array functions
(no self-join). Before expansion, items whose own count cannot exceed the
support are dropped (an itemset is never more frequent than its items), so
rare items never multiply into subsets. Counting uses partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def parse_items(raw: Column | str, sep: str = ",") -> Column:
    """Distinct items of a delimited basket string, trimmed, sorted by code point; null gives []."""
    c = F.col(raw) if isinstance(raw, str) else raw
    parts = F.filter(F.transform(F.split(c, sep), lambda x: F.trim(x)), lambda x: x != F.lit(""))
    return F.coalesce(F.array_sort(F.array_distinct(parts)), F.array().cast("array<string>"))


def basket_items(baskets: DataFrame, id_col: str = "basket_id", items_col: str = "items"
                 ) -> tuple[DataFrame, DataFrame]:
    """Split baskets into ``(id, items)`` rows with at least one item, and the rest (to quarantine)."""
    parsed = baskets.select("*", parse_items(items_col).alias("_items"))
    good = parsed.filter(F.size("_items") > 0).select(id_col, F.col("_items").alias("items"))
    bad = parsed.filter(F.size("_items") == 0).drop("_items")
    return good, bad


def k_subsets(items: Column, k: int) -> Column:
    """All sorted ``k``-element subsets of a sorted array of distinct items (empty when too short)."""
    n = F.size(items)
    combos = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.array(i))
    for _ in range(k - 1):
        combos = F.flatten(F.transform(
            combos, lambda c: F.transform(
                F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                         lambda j: j > F.element_at(c, -1)),
                lambda j: F.concat(c, F.array(j)))))
    subsets = F.transform(combos, lambda c: F.transform(c, lambda i: F.element_at(items, i)))
    return F.when(n >= k, subsets).otherwise(F.array().cast("array<array<string>>"))


def basket_subsets(baskets: DataFrame, k: int, id_col: str = "basket_id") -> DataFrame:
    """Every sorted ``k``-item subset of every basket -> ``<id_col>, itemset``."""
    return baskets.select(id_col, F.explode(k_subsets(F.col("items"), k)).alias("itemset"))


def frequent_itemsets(baskets: DataFrame, k: int, support: int,
                      id_col: str = "basket_id") -> DataFrame:
    """Itemsets of exactly ``k`` items contained in more than ``support`` baskets -> ``itemset, n``.

    ``baskets`` has ``<id_col>, items`` with distinct items per basket.
    """
    exploded = baskets.select(id_col, F.explode("items").alias("item"))
    frequent = (exploded.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > support).select("item"))
    kept = exploded.join(frequent, "item", "left_semi")
    regrouped = kept.groupBy(id_col).agg(F.array_sort(F.collect_list("item")).alias("items"))
    subsets = regrouped.select(F.explode(k_subsets(F.col("items"), k)).alias("itemset"))
    return (subsets.groupBy("itemset").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > support))


def frequent_itemsets_fpgrowth(baskets: DataFrame, k: int, support: int) -> DataFrame:
    """The same result through MLlib's FP-growth (useful for wide baskets and large k)."""
    from pyspark.ml.fpm import FPGrowth
    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame([], "itemset array<string>, n bigint")
    model = FPGrowth(itemsCol="items", minSupport=(support + 0.5) / total).fit(baskets)
    sets = model.freqItemsets.filter(F.size("items") == k)
    return sets.select(F.array_sort("items").alias("itemset"), F.col("freq").alias("n")).filter(
        F.col("n") > support)
