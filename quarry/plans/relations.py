"""Relational algebra jobs over relation A (``persons``) and relation B (``person_details``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as ops
from quarry.sources.files import write_lines
from quarry.sources.tables import SCHEMAS, read_table

A_COLUMNS = ["person_id", "name", "age", "weight"]


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def relation_select(spark: SparkSession, data_dir: str, age: int = 40) -> DataFrame:
    """Rows of relation A whose age equals ``age``; duplicates kept."""
    return ops.select_rows(_persons(spark, data_dir), "age", age)


RELATION_SELECT_SQL = """
SELECT person_id, name, age, weight, roster FROM persons WHERE age = 40
"""


def relation_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation A projected onto person_id, name and age as a set."""
    return ops.project(_persons(spark, data_dir), ["person_id", "name", "age"])


RELATION_PROJECT_SQL = """
SELECT DISTINCT person_id, name, age FROM persons
"""


def relation_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of relation A present in both roster r1 and roster r2."""
    return ops.set_op_by_tag(_persons(spark, data_dir), A_COLUMNS, "roster", ["r1", "r2"])


RELATION_INTERSECT_SQL = """
SELECT person_id, name, age, weight FROM persons WHERE roster = 'r1'
INTERSECT
SELECT person_id, name, age, weight FROM persons WHERE roster = 'r2'
"""


def relation_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of relation A in roster r1 and in neither r2 nor r3."""
    return ops.set_op_by_tag(_persons(spark, data_dir), A_COLUMNS, "roster", ["r1"], ["r2", "r3"])


RELATION_DIFFERENCE_SQL = """
SELECT person_id, name, age, weight FROM persons WHERE roster = 'r1'
EXCEPT
SELECT person_id, name, age, weight FROM persons WHERE roster IN ('r2', 'r3')
"""


def relation_natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation A joined with relation B on person_id."""
    return ops.natural_join(_persons(spark, data_dir),
                            read_table(spark, data_dir, "person_details"), "person_id")


RELATION_NATURAL_JOIN_SQL = """
SELECT p.person_id, p.name, p.age, p.weight, p.roster, d.gender, d.height
FROM persons p JOIN person_details d ON p.person_id = d.person_id
"""


def _csv_line(df: DataFrame) -> DataFrame:
    return df.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                        for c in df.columns]).alias("line"))


def _read_a(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["persons"]).parquet(path)


def roster_changes(spark: SparkSession, data_dir: str, old: str = "r1", new: str = "r2") -> DataFrame:
    """People added to, removed from or changed between two rosters, with the columns that differ."""
    return ops.changes(_persons(spark, data_dir), "person_id", "roster", old, new, A_COLUMNS[1:])


ROSTER_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT person_id, name, age, weight, true AS there FROM persons WHERE roster = 'r1'),
n AS (SELECT DISTINCT person_id, name, age, weight, true AS there FROM persons WHERE roster = 'r2'),
d AS (SELECT coalesce(o.person_id, n.person_id) AS person_id,
             CASE WHEN o.there IS NULL THEN 'added' WHEN n.there IS NULL THEN 'removed' ELSE 'changed' END AS change,
             CASE WHEN o.there AND n.there THEN list_filter([
                 CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
                 CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
                 CASE WHEN o.weight IS DISTINCT FROM n.weight THEN 'weight' END], lambda c: c IS NOT NULL)
             ELSE [] END AS changed_columns
      FROM o FULL JOIN n ON o.person_id = n.person_id)
SELECT * FROM d WHERE change <> 'changed' OR len(changed_columns) > 0
"""


def run_roster_changes(spark: SparkSession, input_path: str, output_path: str, old: str, new: str) -> None:
    """Entry point: write ``id<TAB>change<TAB>columns`` lines for people who differ between two rosters."""
    found = ops.changes(_read_a(spark, input_path), "person_id", "roster", old, new, A_COLUMNS[1:])
    write_lines(found.select(F.concat_ws("\t", "person_id", "change", F.array_join("changed_columns", ","))),
                output_path)


def run_select(spark: SparkSession, input_path: str, output_path: str,
               column: str, value) -> None:
    """Entry point: write the rows whose ``column`` equals ``value`` as comma-separated lines."""
    write_lines(_csv_line(ops.select_rows(_read_a(spark, input_path), column, value)), output_path)


def run_project(spark: SparkSession, input_path: str, output_path: str,
                columns: list[str]) -> None:
    """Entry point: write the distinct projection onto ``columns``."""
    write_lines(_csv_line(ops.project(_read_a(spark, input_path), columns)), output_path)


def run_intersect(spark: SparkSession, input_path: str, output_path: str,
                  first: str, second: str) -> None:
    """Entry point: write rows present in both named relations (rosters)."""
    p = _read_a(spark, input_path)
    write_lines(_csv_line(ops.set_op_by_tag(p, A_COLUMNS, "roster", [first, second])), output_path)


def run_difference(spark: SparkSession, input_path: str, output_path: str, keep: str) -> None:
    """Entry point: write ``id,name,age,weight`` rows found only in relation ``keep``."""
    p = _read_a(spark, input_path)
    write_lines(_csv_line(ops.set_op_by_tag(p, A_COLUMNS, "roster", [keep], None)), output_path)


def run_natural_join(spark: SparkSession, a_path: str, b_path: str, output_path: str,
                     column: str = "person_id") -> None:
    """Entry point: join relation A and relation B on ``column`` and write comma-separated lines."""
    a = _read_a(spark, a_path)
    b = spark.read.schema(SCHEMAS["person_details"]).parquet(b_path)
    write_lines(_csv_line(ops.natural_join(a, b, column)), output_path)
