"""Association rules from the item pairs and triples that baskets often hold.

Sets grow level by level: a triple is built only in baskets that hold it and only if all three of
its pairs are frequent, as a set is never more frequent than a part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.itemsets import k_subsets
from quarry.session import scratch_path


def _count(sets: DataFrame, support: int, path: str) -> DataFrame:
    """Frequent ``itemset, n``, written to ``path``, as each level is used several times."""
    (sets.groupBy("itemset").agg(F.count("*").alias("n")).where(F.col("n") > support)
     .write.parquet(path))
    return sets.sparkSession.read.parquet(path)


def frequent_sets(baskets: DataFrame, support: int, id_col: str, folder: str) -> DataFrame:
    """Single items, pairs and triples in more than ``support`` baskets -> ``itemset, n``.

    ``baskets`` has ``<id_col>, items`` with sorted distinct items; ids must be unique.
    """
    spark = baskets.sparkSession
    items = baskets.select(id_col, F.explode("items").alias("item"))
    single = _count(items.select(F.array("item").alias("itemset")), support, f"{folder}/items")
    kept = (items.join(single.select(F.get("itemset", 0).alias("item")), "item", "left_semi")
            .groupBy(id_col).agg(F.array_sort(F.collect_list("item")).alias("items")))
    (kept.select(id_col, F.explode(k_subsets(F.col("items"), 2)).alias("itemset"))
     .write.parquet(f"{folder}/pairs-in-baskets"))
    in_baskets = spark.read.parquet(f"{folder}/pairs-in-baskets")
    pairs = _count(in_baskets, support, f"{folder}/pairs")
    # A frequent pair and a later item make a triple if both other pairs are frequent as well.
    linked = (in_baskets.join(pairs, "itemset", "left_semi").groupBy(id_col)
              .agg(F.collect_list("itemset").alias("pairs")))
    triples = F.flatten(F.transform("pairs", lambda p: F.transform(
        F.filter("pairs", lambda q: (q[0] == p[1]) & F.array_contains(F.col("pairs"), F.array(p[0], q[1]))),
        lambda q: F.array(p[0], p[1], q[1]))))
    triple = _count(linked.select(F.explode(triples).alias("itemset")), support, f"{folder}/triples")
    return single.unionByName(pairs).unionByName(triple)


def association_rules(baskets: DataFrame, total: int, support: int, id_col: str = "basket_id") -> DataFrame:
    """A rule for every item of every frequent pair and triple, the other items implying it.

    -> ``antecedent, consequent, n`` (baskets with all items), ``confidence`` (their share of those
    with the antecedent) and ``lift`` (how many times the consequent's share of all ``total``
    baskets). No rule is left out for a low confidence or lift.
    """
    sets = frequent_sets(baskets, support, id_col, scratch_path(baskets.sparkSession, "rules"))
    rules = sets.where(F.size("itemset") > 1).select("itemset", "n", F.explode("itemset").alias("consequent"))
    rules = rules.select("n", "consequent", F.array_remove("itemset", F.col("consequent")).alias("antecedent"))
    given = sets.select(F.col("itemset").alias("antecedent"), F.col("n").alias("_given"))
    alone = sets.where(F.size("itemset") == 1).select(F.get("itemset", 0).alias("consequent"),
                                                      F.col("n").alias("_alone"))
    confidence = F.col("n") / F.col("_given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "n", confidence.alias("confidence"),
        (confidence * total / F.col("_alone")).alias("lift"))
