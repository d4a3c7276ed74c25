"""Generic frame shaping: conforming to a schema and filling defaults.

Used at the edges, where a table arrives from another job or an export whose
optional columns may be missing or hold nulls and NaNs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None,
            absent: dict[str, object] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, renaming first and casting to the declared types.

    Columns listed in ``absent`` may be missing from ``df`` and are then filled
    with the given literal (for example an empty ``product_text``).
    """
    renames = renames or {}
    absent = absent or {}
    for old, new in renames.items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in absent:
            cols.append(F.lit(absent[f.name]).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"missing column {f.name!r}")
    return df.select(*cols)


def fill_defaults(df: DataFrame, defaults: dict[str, object], integers: tuple[str, ...] = ()) -> DataFrame:
    """Replace null (and NaN, for floating columns) by a default; ``integers`` become bigint."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        col = F.col(c)
        if c in defaults:
            if isinstance(types[c], (T.DoubleType, T.FloatType)):
                col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
            col = F.coalesce(col, F.lit(defaults[c]).cast(types[c]))
        if c in integers:
            col = F.floor(col).cast("bigint") if isinstance(types[c], (T.DoubleType, T.FloatType)) else col.cast("bigint")
        out.append(col.alias(c))
    return df.select(*out)
