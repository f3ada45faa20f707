"""Readers and writers for line-oriented text files.

Readers scan folders in parallel with ``spark.read.text`` and parse each line
with built-in string functions. Numbers that fail to parse raise (ANSI casts),
so a malformed input fails the job instead of silently changing results;
jobs that must keep going split bad lines off with the ``*_lines`` parsers
in the operators and quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of files or folders, tagged with each file's base name -> ``file, line``."""
    df = spark.read.text(paths)
    return df.select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def read_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per whole file -> ``doc_id, text`` (``doc_id`` is the file's base name)."""
    df = spark.read.text(paths, wholetext=True)
    return df.select(F.col("_metadata.file_name").alias("doc_id"), F.col("value").alias("text"))


def read_relation(spark: SparkSession, path: str | list[str], schema: T.StructType,
                  sep: str = ",") -> DataFrame:
    """Typed delimited records. Values are read as text and cast, so ``1`` is a true boolean."""
    raw = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    df = spark.read.csv(path, schema=raw, sep=sep, mode="FAILFAST")
    return df.select(*[F.trim(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_vectors(spark: SparkSession, path: str | list[str], sep: str = ",",
                 labelled: bool = False) -> DataFrame:
    """Vectors of any width, one per line -> ``features[, label]``.

    Blank lines are skipped; an empty field is an error, as a shorter vector would hide it.
    """
    df = (read_lines(spark, path).filter(F.trim(F.col("line")) != "")
          .select(F.split(F.trim(F.col("line")), sep).alias("p")))
    nums = F.transform("p", lambda x: x.cast("double"))
    if labelled:
        return df.select(F.slice(nums, 1, F.size(nums) - 1).alias("features"),
                         F.element_at(nums, -1).alias("label"))
    return df.select(nums.alias("features"))


def read_matrix(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Matrix cells written as ``i,j<TAB>v`` -> ``i, j, v``."""
    line = F.col("line")
    key = F.split(F.substring_index(line, "\t", 1), ",")
    return (read_lines(spark, path).filter(F.trim(line) != "")
            .select(F.trim(key[0]).cast("bigint").alias("i"),
                    F.trim(key[1]).cast("bigint").alias("j"),
                    F.trim(F.substring_index(line, "\t", -1)).cast("bigint").alias("v")))


def read_adjacency(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Adjacency lines ``user, f1 f2 ...`` -> edges ``src, dst`` (as written, strings)."""
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    src = F.trim(F.substring_index(line, ",", 1))
    rest = F.trim(F.expr("substring(line, instr(line, ',') + 1)"))
    dst = F.filter(F.split(rest, " +"), lambda x: x != F.lit(""))
    return (read_lines(spark, path).filter(F.instr("line", ",") > 0)
            .select(src.alias("src"), F.explode(dst).alias("dst")))


# Characters that part fields, lists or lines, and how they are written inside a name. The backslash
# comes first when writing and last when reading.
ESCAPES = [("\\", "\\b"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), (",", "\\c")]


def _escaped(name: Column) -> Column:
    for plain, written in ESCAPES:
        name = F.replace(name, F.lit(plain), F.lit(written))
    return name


def _unescaped(name: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        name = F.replace(name, F.lit(written), F.lit(plain))
    return name


def write_ranked_lists(lists: DataFrame, path: str) -> None:
    """Write ``page, rank, links`` as lines ``page<TAB>rank<TAB>l1,l2,...``.

    A page without links has no third field. Tabs, commas, line ends and backslashes in names are
    written as escapes, and ranks with all their digits, so :func:`read_ranked_lists` gets back
    exactly what was written.
    """
    links = F.when(F.size("links") > 0, F.array_join(F.transform("links", _escaped), ","))
    write_lines(lists.select(F.concat_ws("\t", _escaped(F.col("page")), F.col("rank").cast("string"), links)), path)


def read_ranked_lists(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of :func:`write_ranked_lists` -> ``page, rank, links``; a line without a rank is an error."""
    field = F.split("line", "\t")
    links = F.when(F.size(field) > 2, F.transform(F.split(field[2], ","), _unescaped))
    return read_lines(spark, path).select(
        _unescaped(field[0]).alias("page"), field[1].cast("double").alias("rank"),
        F.coalesce(links, F.array().cast("array<string>")).alias("links"))


def read_baskets(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """One basket per line -> ``basket_id, items``; ids follow file order within each file."""
    items = F.filter(F.transform(F.split(F.col("line"), sep), lambda x: F.trim(x)),
                     lambda x: x != F.lit(""))
    return (read_lines(spark, path)
            .select(F.monotonically_increasing_id().alias("basket_id"), items.alias("items"))
            .filter(F.size("items") > 0))


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-string-column table as text lines (one part file per partition)."""
    if len(df.columns) != 1:
        raise ValueError("write_lines expects exactly one string column")
    df.write.mode(mode).text(path)


def save_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a model or intermediate table as Parquet."""
    df.write.mode(mode).parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
