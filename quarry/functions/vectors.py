"""Vector expressions on ``array<double>`` columns.

Distances to a handful of fixed centres are unrolled into plain arithmetic on
``get`` values (null, never an error, out of range), which whole-stage code generation compiles; the
higher-order forms (``zip_with``/``aggregate``) are used only where the width
is not known in advance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_problem(features: Column | str, dim: int) -> Column:
    """Reason a vector is unusable, or null when it is valid.

    Checks, in order: null vector, wrong number of elements, a null element.
    """
    f = F.col(features) if isinstance(features, str) else features
    return (F.when(f.isNull(), F.lit("null_features"))
            .when(F.size(f) != dim, F.lit("wrong_length"))
            .when(F.exists(f, lambda x: x.isNull()), F.lit("null_element")))


def is_valid_vector(features: Column | str, dim: int) -> Column:
    return vector_problem(features, dim).isNull()


def squared_distance(a: Column, b: Column) -> Column:
    """Squared L2 distance of two equal-length arrays (unequal lengths raise)."""
    checked = F.when(F.size(a) == F.size(b), a).otherwise(
        F.raise_error(F.lit("vectors of different lengths")))
    return F.aggregate(F.zip_with(checked, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda acc, v: acc + v)


def euclidean(a: Column, b: Column) -> Column:
    """L2 distance of two equal-length arrays."""
    return F.sqrt(squared_distance(a, b))


def euclidean_fixed(a: Column, b: Column, width: int) -> Column:
    """L2 distance of two arrays known to hold ``width`` elements, unrolled for code generation."""
    total = None
    for d in range(width):
        diff = F.get(a, d) - F.get(b, d)
        total = diff * diff if total is None else total + diff * diff
    return F.sqrt(total)


def hamming(cols_a: Sequence[Column], cols_b: Sequence[Column]) -> Column:
    """Number of positions whose values differ; two nulls are equal."""
    terms = [F.when(x.eqNullSafe(y), F.lit(0)).otherwise(F.lit(1)) for x, y in zip(cols_a, cols_b)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def hamming_arrays(a: Column, b: Column) -> Column:
    """Positions where two equal-length arrays differ (any element type; two nulls are equal)."""
    checked = F.when(F.size(a) == F.size(b), a).otherwise(
        F.raise_error(F.lit("arrays of different lengths")))
    return F.size(F.filter(F.zip_with(checked, b, lambda x, y: ~x.eqNullSafe(y)), lambda d: d))


def squared_distance_to(features: Column, center: Sequence[float]) -> Column:
    """Squared L2 distance to a fixed point, unrolled over its coordinates."""
    total = None
    for d, c in enumerate(center):
        diff = F.get(features, d) - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


# Above this many centre coordinates the assignment is one array expression
# instead of unrolled arithmetic, keeping generated code small for large k.
UNROLL_LIMIT = 4096


def nearest_center(features: Column, centers: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct ``(dist2, id)`` of the nearest fixed centre; ties go to the lower id."""
    if sum(len(c) for _, c in centers) > UNROLL_LIMIT:
        table = F.array(*[F.struct(F.lit(i).alias("id"),
                                   F.array(*[F.lit(float(x)) for x in c]).alias("c"))
                          for i, c in centers])
        dists = F.transform(table, lambda e: F.struct(
            squared_distance(features, e["c"]).alias("dist2"), e["id"].alias("id")))
        return F.array_min(dists)
    cands = [F.struct(squared_distance_to(features, c).alias("dist2"), F.lit(i).alias("id"))
             for i, c in centers]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def elementwise_sums(features: Column, dim: int, weight: Column | None = None) -> list[Column]:
    """Aggregate expressions summing each coordinate (times ``weight``)."""
    w = F.lit(1.0) if weight is None else weight
    return [F.sum(F.get(features, d) * w).alias(f"_s{d}") for d in range(dim)]
