"""Reading a stored cleaned table with schema repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from demandspark.functions.dates import day_of_week, month_of, parse_day_first
from demandspark.schema import CLEAN_COLUMNS


def with_calendar(df: DataFrame, ensure_calendar: bool = True) -> DataFrame:
    """Require ``date``, make it a date, and add ``month`` / ``day_of_week`` only if absent.

    A text date is parsed day first and strictly; text that does not parse is an
    error (``ValueError``), since a stored cleaned table must not hold bad dates.
    """
    if "date" not in df.columns:
        raise KeyError("the stored table has no 'date' column")
    dtype = df.schema["date"].dataType
    if isinstance(dtype, StringType):
        bad = df.filter(F.col("date").isNotNull() & parse_day_first("date").isNull()).limit(1).count()
        if bad:
            raise ValueError("the stored 'date' column holds text that is not a d/M/yyyy date")
        df = df.withColumn("date", parse_day_first("date"))
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        df = df.withColumn("date", F.to_date("date"))
    elif not isinstance(dtype, DateType):
        raise TypeError(f"'date' has unsupported type {dtype.simpleString()}")
    if ensure_calendar:
        if "month" not in df.columns:
            df = df.withColumn("month", month_of("date"))
        if "day_of_week" not in df.columns:
            df = df.withColumn("day_of_week", day_of_week("date"))
    if set(CLEAN_COLUMNS) <= set(df.columns):
        extra = [c for c in df.columns if c not in CLEAN_COLUMNS]
        df = df.select(*CLEAN_COLUMNS, *extra)
    return df


def load_cleaned(spark: SparkSession, path: str, ensure_calendar: bool = True) -> DataFrame:
    """Read a cleaned table stored as parquet and repair its calendar columns."""
    return with_calendar(spark.read.parquet(path), ensure_calendar)
