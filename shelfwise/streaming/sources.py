"""Streaming file sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of ``source`` (a folder or glob) in arrival order."""
    reader = spark.readStream.format(fmt).schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


# Default trigger: process everything available, then stop (a scheduled,
# incremental run).  Pass e.g. {"processingTime": "1 minute"} to run continuously.
AVAILABLE_NOW = {"availableNow": True}


def run_to_end(query) -> None:
    """Block until an available-now query has processed everything, then
    surface any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
