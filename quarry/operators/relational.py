"""Relational algebra: selection, projection, intersection, difference, natural join.

Set operations use Spark's null-safe semi and anti joins (``intersect`` and
``subtract`` rewrite to them), so two nulls compare equal, as in SQL's
INTERSECT and EXCEPT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rows(df: DataFrame, column: str | int, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (a column name or 0-based position); duplicates stay."""
    name = df.columns[column] if isinstance(column, int) else column
    return df.filter(F.col(name) == F.lit(value))


def project(df: DataFrame, columns: list[str], distinct: bool = True) -> DataFrame:
    """Keep ``columns``; with ``distinct`` (the default) the result is a set."""
    out = df.select(*columns)
    return out.distinct() if distinct else out


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs (null-safe comparison)."""
    return a.intersect(b)


def difference(a: DataFrame, *others: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` found in none of ``others`` (null-safe comparison)."""
    if not others:
        return a.distinct()
    rest = others[0]
    for o in others[1:]:
        rest = rest.unionByName(o)
    return a.subtract(rest)


def natural_join(a: DataFrame, b: DataFrame, on: str) -> DataFrame:
    """Inner equi-join on one column, which appears once; duplicates multiply."""
    return a.join(b, on=on, how="inner")


def set_op_by_tag(df: DataFrame, columns: list[str], tag: str, all_of: list[str],
                  none_of: list[str] | None = ()) -> DataFrame:
    """Distinct rows (on ``columns``) present under every tag in ``all_of`` and under none in ``none_of``.

    ``none_of=None`` means under no tag outside ``all_of``.

    For relations stored in one table with a tag column (rosters, sources),
    intersection and difference become one scan and one aggregation: each
    distinct row records which tags it appears under. Grouping treats nulls
    as equal, and repeated rows collapse in the map-side partial aggregation.
    """
    def seen(c) -> Column:
        return F.max(F.when(c, F.lit(1)).otherwise(F.lit(0)))

    flags = [seen(F.col(tag) == t).alias(f"_a{k}") for k, t in enumerate(all_of)]
    cond = F.lit(True)
    for k in range(len(all_of)):
        cond = cond & (F.col(f"_a{k}") == 1)
    if none_of is None:
        flags.append(seen(~F.col(tag).isin(list(all_of))).alias("_other"))
        cond = cond & (F.col("_other") == 0)
        source = df
    else:
        flags += [seen(F.col(tag) == t).alias(f"_n{k}") for k, t in enumerate(none_of)]
        for k in range(len(none_of)):
            cond = cond & (F.col(f"_n{k}") == 0)
        source = df.filter(F.col(tag).isin(list(all_of) + list(none_of)))
    return source.groupBy(*columns).agg(*flags).filter(cond).select(*columns)


def changes(df: DataFrame, key: str, version: str, old: str, new: str, columns: list[str]) -> DataFrame:
    """Keys that differ between two versions of a table -> ``<key>, change, changed_columns``.

    ``version`` names the version of a row; a key's rows within one version are copies. ``change`` is
    added, removed or changed. Two nulls are equal. One grouping finds all three kinds, without a join.
    """
    def side(name: str) -> Column:
        return F.max(F.when(F.col(version) == name, F.struct(*columns)))

    both = df.where(F.col(version).isin(old, new)).groupBy(key).agg(side(old).alias("_old"), side(new).alias("_new"))
    differ = F.filter(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), c) for c in columns]),
                      lambda c: c.isNotNull())
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.size(differ) > 0, "changed"))
    listed = F.when(change == "changed", differ).otherwise(F.array().cast("array<string>"))
    return both.select(key, change.alias("change"), listed.alias("changed_columns")).where("change is not null")
