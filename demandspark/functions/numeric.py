"""Numeric missing-value expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def finite_or_null(df: DataFrame, name: str) -> Column:
    """The column with NaN and +/-infinity replaced by NULL (integers unchanged)."""
    c = F.col(name)
    if not _is_floating(df, name):
        return c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the value is NULL, NaN or +/-infinity."""
    c = F.col(name)
    if not _is_floating(df, name):
        return c.isNull()
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
