"""Declared schemas of the input tables, and a loader that checks them.

Jobs read only the columns they need (Spark prunes the rest at the Parquet
scan), but every load first checks that the required columns exist with the
declared types, so a malformed export fails fast instead of mid-job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..workspace import table_path

_S, _D, _L, _I, _B, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()
_VEC = T.ArrayType(T.FloatType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("item_id", _S), ("title", _S), ("description", _S), ("features", T.ArrayType(_S)),
                        ("store", _S), ("main_category", _S), ("price", _D), ("updated_at", _TS)),
    "reviews": _schema(("review_id", _L), ("version", _I), ("user_id", _S), ("item_id", _S), ("rating", _D),
                       ("title", _S), ("body", _S), ("helpful_votes", _L), ("verified", _B),
                       ("reviewed_at", _TS), ("loaded_at", _TS)),
    "item_embeddings": _schema(("item_id", _S), ("model", _S), ("embedding", _VEC), ("embedded_at", _TS)),
    "requests": _schema(("request_id", _L), ("user_id", _S), ("query", _S), ("query_vec", _VEC),
                        ("requested_at", _TS), ("received_at", _TS)),
    "completions": _schema(("request_id", _L), ("attempt", _I), ("raw_text", _S), ("finished_at", _TS)),
    "listing_vectors": _schema(("listing_id", _L), ("embedding", _VEC)),
}


class SchemaError(ValueError):
    """An input table lacks a required column or has it with the wrong type."""


def check_schema(df: DataFrame, name: str, required: list[str] | None = None) -> DataFrame:
    """Fail when a required column is missing or typed differently from its declaration."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    for col in (required or list(declared)):
        if col not in actual:
            raise SchemaError(f"{name}: missing column {col!r}")
        if actual[col] != declared[col]:
            raise SchemaError(f"{name}: column {col!r} is {actual[col].simpleString()}, "
                              f"expected {declared[col].simpleString()}")
    return df


def load_table(spark: SparkSession, base_dir: str, name: str, required: list[str] | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` after checking its schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    return check_schema(df, name, required)
