"""The project's Parquet tables, read with fixed schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with an
explicit schema keeps types stable and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _TS, _B = (T.LongType(), T.IntegerType(), T.StringType(),
                           T.DoubleType(), T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "text_files": _schema(("file_id", _L), ("path", _S), ("body", _S),
                          ("modified_at", _TS), ("ingested_at", _TS)),
    "wiki_dump": _schema(("dump_line_id", _L), ("line", _S), ("captured_at", _TS)),
    "friend_lists": _schema(("line_id", _L), ("source", _S), ("line", _S)),
    "patents": _schema(("patent_id", _L), ("grant_year", _I), ("app_year", _I),
                       ("country", _S), ("state", _S), ("assignee_id", _L),
                       ("claims", _I), ("nclass", _I), ("category", _I),
                       ("subcategory", _I)),
    "citations": _schema(("citing", _L), ("cited", _L), ("recorded_at", _TS),
                         ("arrived_at", _TS)),
    "vectors": _schema(("vec_id", _L), ("features", T.ArrayType(_D, True)), ("label", _I)),
    "responses": _schema(("response_id", _L), ("region", _S), ("age_band", _S),
                         ("income_band", _S), ("has_degree", _S), ("contact", _S),
                         ("answer", _S)),
    "baskets": _schema(("basket_id", _L), ("placed_at", _TS), ("items", _S)),
    "matrix_cells": _schema(("matrix", _S), ("i", _L), ("j", _L), ("v", _L)),
    "symbol_steps": _schema(("seq_id", _L), ("t", _I), ("symbol", _I), ("state", _I)),
    "persons": _schema(("person_id", _L), ("name", _S), ("age", _I), ("weight", _D),
                       ("roster", _S)),
    "person_details": _schema(("person_id", _L), ("gender", _B), ("height", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table from ``data_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
