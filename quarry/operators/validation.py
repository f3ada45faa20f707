"""Cross-validation of the classifiers over categorical attributes.

Equal labelled rows of a fold are counted once, in a single scan of the data. All models are trained
from these counts, each on those of the other folds, and predict the counted rows of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import bayes, tree
from quarry.session import scratch_path
from quarry.sources.store import RoundStore


def cross_validate(df: DataFrame, label: str, attrs: Sequence[str], fold: Column, folds: int,
                   classes: Sequence[str]) -> DataFrame:
    """Predictions of three methods for labelled rows -> ``method, answer, prediction, n``.

    ``fold`` is a row's fold, 0 to ``folds`` - 1; rows without a label or a fold take no part. The
    methods are ``counts`` and ``smoothed`` (naive Bayes over ``classes``) and ``tree``, whose
    prediction is null where no rule holds. Value domains, too, come from the training folds alone.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "fold-counts")
    named = df.where(F.col(label).isNotNull()).select(
        F.col(label).alias("label"), fold.cast("int").alias("fold"), *[F.col(a).cast("string").alias(a) for a in attrs])
    (named.where(F.col("fold").between(0, folds - 1)).groupBy(*named.columns).agg(F.count(F.lit(1)).alias("n"))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    counts_path = scratch_path(spark, "fold-models")
    (bayes.unpivot(rows.withColumn("every", F.lit(None).cast("string")), [*attrs, "every"], ["fold", "label", "n"])
     .groupBy("fold", "label", F.when(F.col("attr") != "every", F.col("attr")).alias("attr"), "value")
     .agg(F.sum("n").alias("n")).write.parquet(counts_path))
    counts = spark.read.parquet(counts_path)
    found = []
    for f in range(folds):
        model = counts.where(F.col("fold") != f).groupBy("label", "attr", "value").agg(F.sum("n").alias("n"))
        own = rows.where(F.col("fold") == f)
        for method, predict in (("counts", bayes.bayes_predict), ("smoothed", bayes.smoothed_predict)):
            found.append(predict(own, model, attrs, classes, "row").select(
                F.lit(method).alias("method"), "row", F.col("label").alias("prediction")))

    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    rules = tree.tree_fit(rows.withColumn("fold", F.explode(others)), "label", attrs,
                          RoundStore(spark, scratch_path(spark, "fold-trees"), fresh=True), tree="fold", weight="n")
    found.append(tree.apply_rules(rows, rules, ["fold", *attrs]).select(F.lit("tree").alias("method"), "row", "prediction"))
    return (reduce(DataFrame.unionAll, found).join(rows.select("row", F.col("label").alias("answer"), "n"), "row")
            .groupBy("method", "answer", "prediction").agg(F.sum("n").alias("n")))
