"""File sources and sinks: round trips and loader rules."""

import os

import pytest


def test_schema_check_rejects_bad_types(spark, scratch_dir):
    from shoplens.sources.tables import SchemaError, check_schema
    bad = spark.createDataFrame([("x", 1)], "item_id string, price int")
    with pytest.raises(SchemaError):
        check_schema(bad, "products", ["item_id", "price"])
    with pytest.raises(SchemaError):
        check_schema(bad, "products", ["title"])
