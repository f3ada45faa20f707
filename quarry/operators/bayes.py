"""Naive Bayes over categorical attributes.

The count model has one row per class and one per (class, attribute, value)
that occurs. Scoring never crosses rows with the model: for each attribute
the model is pivoted to one row per value holding the counts of every
declared class, and rows look their value up with an equi-join (null is a
value, so the join is null-safe). Lookups are tiny next to the rows, so
adaptive execution broadcasts them at runtime. Scores for all classes are then
array arithmetic inside the row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small
from quarry.session import checkpoint_root

# Size up to which the counts of one attribute's values are copied to every executor.
LOOKUP_BYTES = 64 << 20
DIGITS = 10**18  # base of products beyond 64 bits


def unpivot(df: DataFrame, attrs: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, attribute) -> ``<keep>, attr, value``."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).cast("string").alias("value"))
                      for a in attrs])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(
        *keep, F.col("_p.attr").alias("attr"), F.col("_p.value").alias("value"))


def bayes_fit(df: DataFrame, label: str, attrs: Sequence[str]) -> DataFrame:
    """Count model of labelled rows -> ``label, attr, value, n``; class rows have null attr and value."""
    train = df.filter(F.col(label).isNotNull())
    classes = train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
        "label", F.lit(None).cast("string").alias("attr"), F.lit(None).cast("string").alias("value"), "n")
    triples = (unpivot(train.withColumnRenamed(label, "label"), attrs, ["label"])
               .groupBy("label", "attr", "value").agg(F.count(F.lit(1)).alias("n")))
    return classes.unionByName(triples)


def classes_of(model: DataFrame) -> list[str]:
    """The classes of a count model in code-point order."""
    return sorted(r[0] for r in model.where("attr is null").select("label").collect())


def lookup_table(model: DataFrame, classes: Sequence[str]) -> DataFrame:
    """The count model pivoted by class -> ``attr, value, counts`` (counts in ``classes`` order).

    Class totals are the row with a null ``attr``. The table is model-sized;
    it is checkpointed so the lookups, class totals and value counts that
    follow read it instead of aggregating the training rows again.
    """
    checkpoint_root(model.sparkSession)
    counts = F.array(*[F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(F.lit(0))).cast("bigint")
                       for c in classes])
    return model.groupBy("attr", "value").agg(counts.alias("counts")).checkpoint(eager=True)


def _class_counts(table: DataFrame, classes: Sequence[str]) -> list[int]:
    row = table.filter(F.col("attr").isNull()).select("counts").first()
    return [int(x) for x in row[0]] if row else [0] * len(classes)


def _with_counts(rows: DataFrame, table: DataFrame, attrs: Sequence[str],
                 classes: Sequence[str]) -> DataFrame:
    """Add ``_c<k>``: the per-class counts of the row's value of the k-th attribute (zeros if unseen)."""
    zeros = F.array(*[F.lit(0).cast("bigint") for _ in classes])
    out = rows
    for k, a in enumerate(attrs):
        per_value = table.filter(F.col("attr") == a).select(
            F.col("value").alias("_v"), F.col("counts").alias(f"_c{k}"))
        # Few values stand for many rows, so a shuffle on them would leave most tasks idle.
        per_value = broadcast_if_small(per_value, LOOKUP_BYTES // (8 * len(classes) + 64))
        out = (out.join(per_value, out[a].cast("string").eqNullSafe(per_value["_v"]), "left")
               .drop("_v").withColumn(f"_c{k}", F.coalesce(F.col(f"_c{k}"), zeros)))
    return out


def bayes_scores(rows: DataFrame, model: DataFrame, attrs: Sequence[str],
                 classes: Sequence[str], id_col: str) -> DataFrame:
    """Count-based score of every row for every declared class -> ``<id_col>, label, pos, score, exact``.

    score(c) = N(c) * product of count(c, a, row's value), with no division
    or smoothing; ``exact`` is the product as decimal(38, 0) (null if it does
    not fit) and ``score`` the same value as a double.
    """
    table = lookup_table(model, classes)
    n_c = _class_counts(table, classes)
    looked = _with_counts(rows.select(id_col, *attrs), table, attrs, classes)
    per_class = []
    for i, c in enumerate(classes):
        exact: Column = F.lit(n_c[i]).cast("decimal(38,0)")
        dbl: Column = F.lit(float(n_c[i]))
        for k in range(len(attrs)):
            cnt = F.get(F.col(f"_c{k}"), i)
            exact = F.try_multiply(exact, cnt.cast("decimal(38,0)"))
            dbl = dbl * cnt.cast("double")
        score = F.coalesce(exact.cast("double"), dbl)
        per_class.append(F.struct(F.lit(c).alias("label"), F.lit(i).alias("pos"),
                                  score.alias("score"), exact.alias("exact")))
    return looked.select(id_col, F.explode(F.array(*per_class)).alias("_s")).select(
        id_col, "_s.label", "_s.pos", "_s.score", "_s.exact")


def exact_product(factors: Column) -> Column:
    """The product of an array of non-negative longs, as digits to the base 10^18, greatest first.

    Products of equally many factors have equally many digits and so compare like numbers.
    """
    def times(digits: Column, factor: Column) -> Column:
        def step(state: Column, digit: Column) -> Column:
            whole = digit.cast("decimal(18,0)") * factor.cast("decimal(19,0)") + state["carry"]
            return F.struct(F.call_function("div", whole, F.lit(DIGITS)).alias("carry"),
                            F.concat(state["digits"], F.array((whole % DIGITS).cast("long"))).alias("digits"))

        start = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<long>").alias("digits"))
        return F.aggregate(digits, start, step, lambda end: F.concat(end["digits"], F.array(end["carry"])))

    return F.reverse(F.aggregate(factors, F.array(F.lit(1).cast("long")), times))


def bayes_predict(rows: DataFrame, model: DataFrame, attrs: Sequence[str], classes: Sequence[str],
                  id_col: str) -> DataFrame:
    """The class with the highest count-based score of every row -> ``<id_col>, label, score``.

    Ties (all-zero included) go to the earlier declared class. The best class is chosen inside the
    row. Scores of any size are compared exactly: where doubles are too close to tell, the whole
    products decide.
    """
    table = lookup_table(model, classes)
    n_c = F.array(*[F.lit(n).cast("long") for n in _class_counts(table, classes)])
    looked = _with_counts(rows.select(id_col, *attrs), table, attrs, classes)

    def factors(i: Column) -> list[Column]:
        return [F.get(n_c, i), *(F.get(F.col(f"_c{k}"), i) for k in range(len(attrs)))]

    every = F.sequence(F.lit(0), F.lit(len(classes) - 1))
    scores = F.transform(every, lambda i: reduce(mul, [f.cast("double") for f in factors(i)]))
    scored = looked.withColumn("_scores", scores).withColumn("_top", F.array_max("_scores"))
    close = scored.withColumn("_close", F.filter(
        every, lambda i: F.get("_scores", i) >= F.col("_top") * (1 - 1e-9)))
    exact = F.array_max(F.transform("_close", lambda i: F.struct(
        exact_product(F.array(*factors(i))).alias("product"), (-i).alias("place"))))
    best = (F.when((F.size("_close") == 1) | (F.col("_top") == 0), F.get("_close", 0))
            .otherwise(-exact["place"]))
    names = F.array(*map(F.lit, classes))
    return close.withColumn("_best", best).select(
        id_col, F.get(names, F.col("_best")).alias("label"), F.get("_scores", F.col("_best")).alias("score"))


def smoothed_predict(rows: DataFrame, model: DataFrame, attrs: Sequence[str],
                     classes: Sequence[str], id_col: str) -> DataFrame:
    """Textbook naive Bayes with add-one smoothing in log space -> ``<id_col>, label, log_score``.

    log_score(c) = ln((N(c) + 1) / (N + C)) + sum over attributes of
    ln((count(c, a, v) + 1) / (N(c) + V(a))), with C declared classes and V(a)
    the distinct values (null included) of a among training rows.
    """
    table = lookup_table(model, classes)
    n_c = _class_counts(table, classes)
    total = sum(n_c)
    v_a = {r["attr"]: int(r["v"]) for r in table.filter(F.col("attr").isNotNull())
           .groupBy("attr").agg(F.count(F.lit(1)).alias("v")).collect()}
    looked = _with_counts(rows.select(id_col, *attrs), table, attrs, classes)
    per_class = []
    for i, c in enumerate(classes):
        s: Column = F.lit(math.log((n_c[i] + 1) / (total + len(classes))))
        for k, a in enumerate(attrs):
            cnt = F.get(F.col(f"_c{k}"), i).cast("double")
            s = s + F.ln((cnt + F.lit(1.0)) / F.lit(float(n_c[i] + v_a.get(a, 0))))
        per_class.append(F.struct((-s).alias("neg"), F.lit(i).alias("pos"), F.lit(c).alias("label"),
                                  s.alias("log_score")))
    best = F.array_min(F.array(*per_class))
    return looked.select(id_col, best["label"].alias("label"), best["log_score"].alias("log_score"))

