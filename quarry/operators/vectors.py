"""Dense vectors: validation, grouped weighted means, random tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import elementwise_sums, euclidean, hamming_arrays, vector_problem


def validate_vectors(df: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Add ``valid`` and ``reason`` (null_features, wrong_length, null_element) to every row."""
    reason = vector_problem(features, dim)
    return df.select("*", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_points(df: DataFrame, dim: int, features: str = "features") -> DataFrame:
    return df.filter(vector_problem(features, dim).isNull())


def weighted_vector_mean(df: DataFrame, keys: list[str], dim: int, features: str = "features",
                         weight: Column | None = None) -> DataFrame:
    """Per group: ``n`` rows, weight total, element-wise weighted ``total`` and ``mean`` (sum w*x / sum w)."""
    w = F.lit(1.0) if weight is None else weight
    sums = elementwise_sums(F.col(features), dim, w)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("_w"), *sums)
    total = F.array(*[F.col(f"_s{d}") for d in range(dim)])
    mean = F.array(*[F.col(f"_s{d}") / F.col("_w") for d in range(dim)])
    return agg.select(*keys, "n", total.alias("total"), mean.alias("mean"))


def share_vectors(df: DataFrame, owner: str, category: str) -> DataFrame:
    """How each owner's rows spread over the categories -> ``<owner>, n, features``.

    ``features`` has one share per category found in ``df``, in ascending order. Rows without an
    owner only add their category; rows without a category count in ``n`` alone.
    """
    # As many as a vector has elements.
    places = sorted(r[0] for r in df.select(category).distinct().collect() if r[0] is not None)
    counts = df.where(F.col(owner).isNotNull()).groupBy(owner, category).agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col(category).isNotNull(), F.struct(category, "n"))
    owners = counts.groupBy(owner).agg(F.sum("n").alias("n"),
                                       F.map_from_entries(F.collect_list(entry)).alias("_counts"))
    of = F.lit(places) if places else F.array()
    shares = F.transform(of, lambda c: F.coalesce(F.try_element_at("_counts", c), F.lit(0)) / F.col("n"))
    return owners.select(owner, "n", shares.alias("features"))


def uniform01(seed: int, *cols: Column) -> Column:
    """A reproducible uniform double in [0, 1) from a hash of ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def random_vectors(ids: DataFrame, dim: int, seed: int, id_col: str = "vec_id",
                   scale: float = 5.0) -> DataFrame:
    """One vector per id with coordinates ``round(scale * u)``, ``u`` uniform in [0, 1)."""
    coords = [F.round(F.lit(scale) * uniform01(seed, F.col(id_col), F.lit(d))) for d in range(dim)]
    return ids.select(id_col, F.array(*coords).alias("features"))


def random_matrix(spark, rows: int, cols: int, seed: int, high: int = 100) -> DataFrame:
    """Dense ``rows x cols`` matrix of integers 0..high-1 as cells ``i, j, v`` (1-based)."""
    cells = spark.range(0, rows * cols)
    i = (F.col("id") / F.lit(cols)).cast("bigint") + 1
    j = F.pmod(F.col("id"), F.lit(cols)) + 1
    return (cells.select(i.alias("i"), j.alias("j"))
            .withColumn("v", F.pmod(F.xxhash64(F.lit(seed), "i", "j"), F.lit(high)).cast("bigint")))


def pair_distances(pairs: DataFrame, left: DataFrame, right: DataFrame, metric: str = "euclidean",
                   left_id: str = "a_id", right_id: str = "b_id",
                   features: str = "features") -> DataFrame:
    """Distances for candidate pairs ``left_id, right_id`` -> ``left_id, right_id, dist``.

    ``metric`` is ``euclidean`` (L2 over numeric arrays) or ``hamming``
    (unequal positions, any element type). Pairs come from an index or a
    blocking key, never from pairing every row with every row; each side is
    joined to the pairs on its id.
    """
    fn = {"euclidean": euclidean, "hamming": hamming_arrays}[metric]
    l = left.select(F.col(left_id), F.col(features).alias("_fa"))
    r = right.select(F.col(right_id), F.col(features).alias("_fb"))
    return (pairs.select(left_id, right_id).join(l, left_id).join(r, right_id)
            .select(left_id, right_id, fn(F.col("_fa"), F.col("_fb")).alias("dist")))
