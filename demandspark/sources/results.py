"""Sinks for cleaned tables and result tables, and their readers.

Tables are written with ``mode("overwrite")`` to the path the caller names, so a
re-run replaces the earlier version at that path.  Result tables can be parquet,
JSON (one object per line) or CSV with a header row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` (replacing it) and return the path."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def read_result(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: StructType | None = None) -> DataFrame:
    """Read a result table back; JSON and CSV use ``schema`` when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)
