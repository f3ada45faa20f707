"""Basket jobs over raw ``baskets`` strings: parsing, subsets, frequent pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import itemsets as ops
from quarry.operators import rules
from quarry.sources.files import write_lines
from quarry.sources.tables import SCHEMAS, read_table


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "baskets")


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basket's distinct, trimmed, sorted items; baskets without items are left out."""
    good, _ = ops.basket_items(_baskets(spark, data_dir))
    return good


_ITEMS_SQL = """
items AS (SELECT basket_id,
                 list_sort(list_distinct(list_filter(list_transform(string_split(items, ','),
                     lambda x: trim(x, ' ')), lambda x: x <> ''))) AS items
          FROM baskets WHERE items IS NOT NULL)
"""

BASKET_ITEMS_SQL = "WITH " + _ITEMS_SQL + "SELECT basket_id, items FROM items WHERE len(items) > 0"


def run_basket_items(spark: SparkSession, input_path: str, output_path: str,
                     quarantine_path: str) -> dict[str, int]:
    """Entry point: write parsed baskets, and baskets without items to a quarantine table."""
    good, bad = ops.basket_items(spark.read.schema(SCHEMAS["baskets"]).parquet(input_path))
    good.write.mode("overwrite").parquet(output_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return {"quarantined": spark.read.parquet(quarantine_path).count()}


def basket_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sorted two-item subsets of every basket."""
    good, _ = ops.basket_items(_baskets(spark, data_dir))
    return ops.basket_subsets(good, 2)


_PAIRS_SQL = _ITEMS_SQL + """,
e AS (SELECT basket_id, unnest(items) AS item, generate_subscripts(items, 1) AS k FROM items),
pairs AS (SELECT x.basket_id, [x.item, y.item] AS itemset FROM e x JOIN e y
          ON x.basket_id = y.basket_id AND x.k < y.k)
"""

BASKET_SUBSETS_SQL = "WITH " + _PAIRS_SQL + "SELECT basket_id, itemset FROM pairs"


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs in more than floor(baskets / 1000) baskets."""
    raw = _baskets(spark, data_dir)
    support = raw.count() // 1000
    good, _ = ops.basket_items(raw)
    return ops.frequent_itemsets(good, 2, support)


FREQUENT_ITEMSETS_SQL = "WITH " + _PAIRS_SQL + """
SELECT itemset, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY itemset
HAVING count(*) > (SELECT count(*) FROM baskets) // 1000
"""


def run_frequent_itemsets(spark: SparkSession, input_path: str, k: int, support: int,
                          output_path: str) -> None:
    """Entry point: write ``item1,item2,...<TAB>n`` lines for itemsets of size ``k`` above ``support``."""
    good, _ = ops.basket_items(spark.read.schema(SCHEMAS["baskets"]).parquet(input_path))
    out = ops.frequent_itemsets(good, k, support)
    write_lines(out.select(F.concat(F.array_join("itemset", ","), F.lit("\t"),
                                    F.col("n").cast("string"))), output_path)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules from item pairs and triples in more than floor(baskets / 1000) baskets, with confidence and lift."""
    raw = _baskets(spark, data_dir)
    total = raw.count()
    good, _ = ops.basket_items(raw)
    return rules.association_rules(good, total, total // 1000)


ASSOCIATION_RULES_SQL = "WITH " + _ITEMS_SQL + """,
e AS (SELECT basket_id, unnest(items) AS item FROM items),
b AS (SELECT count(*) AS total FROM baskets),
s AS (SELECT [item] AS itemset, count(*) AS n FROM e GROUP BY item
      UNION ALL
      SELECT [x.item, y.item], count(*) FROM e x JOIN e y ON x.basket_id = y.basket_id AND x.item < y.item
      GROUP BY x.item, y.item
      UNION ALL
      SELECT [x.item, y.item, z.item], count(*) FROM e x JOIN e y ON x.basket_id = y.basket_id AND x.item < y.item
      JOIN e z ON y.basket_id = z.basket_id AND y.item < z.item GROUP BY x.item, y.item, z.item),
r AS (SELECT itemset, n, unnest(itemset) AS consequent FROM s
      WHERE len(itemset) > 1 AND n > (SELECT total FROM b) // 1000)
SELECT g.itemset AS antecedent, r.consequent, CAST(r.n AS BIGINT) AS n, r.n / g.n AS confidence,
       r.n / g.n * (SELECT total FROM b) / o.n AS lift
FROM r JOIN s g ON g.itemset = list_filter(r.itemset, lambda x: x <> r.consequent)
JOIN s o ON o.itemset = [r.consequent]
"""


def run_association_rules(spark: SparkSession, input_path: str, support: int, output_path: str) -> None:
    """Entry point: write ``a,b<TAB>consequent<TAB>n<TAB>confidence<TAB>lift`` lines."""
    raw = spark.read.schema(SCHEMAS["baskets"]).parquet(input_path)
    found = rules.association_rules(ops.basket_items(raw)[0], raw.count(), support)
    write_lines(found.select(F.concat_ws("\t", F.array_join("antecedent", ","), "consequent", "n",
                                         "confidence", "lift")), output_path)
