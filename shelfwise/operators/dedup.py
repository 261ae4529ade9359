"""Removing identical copies of rows.

Loaders re-send rows, so "rows equal in every column count once" is the
default reading of every raw table.  Spark cannot group on map columns, so
maps are compared through their sorted entries while the original map value
is carried along unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df``; map columns compare by content.

    Planned as a hash aggregate with a map-side partial step, so a row
    re-sent many times collapses before the shuffle.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, MapType)]
    if not maps:
        return df.dropDuplicates()
    keyed = df
    for m in maps:
        keyed = keyed.withColumn(f"__{m}_entries", F.array_sort(F.map_entries(F.col(m))))
    group_cols = [c for c in keyed.columns if c not in maps]
    out = keyed.groupBy(*group_cols).agg(*[F.first(m).alias(m) for m in maps])
    return out.select(*df.columns)


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    Cheaper than ``distinct_rows`` (only the key is hashed and compared) and
    valid only under that promise; ``check_unique`` verifies it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def catalog_records(meta: DataFrame) -> DataFrame:
    """The catalog with re-loaded copies removed: one record per parent_asin."""
    return distinct_by_key(meta, "parent_asin")
