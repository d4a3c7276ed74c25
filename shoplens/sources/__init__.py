"""Scans and sinks: Parquet, CSV, JSON Lines and shard folders, plus checked table loads."""
from .tables import SCHEMAS, SchemaError, check_schema, load_table

__all__ = ["SCHEMAS", "SchemaError", "check_schema", "load_table"
           ]
