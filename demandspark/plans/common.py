"""Inputs shared by the jobs: the cleaned readings and their train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.operators.cleaning import cleaned_readings
from demandspark.operators.splits import hash_split
from demandspark.schema import KEY
from demandspark.sources.shared import shared_table
from demandspark.sources.tables import read_table, table_path

TRAIN_FRAC = 0.8
MODULO = 100


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bike_hours")


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned readings: one validated row per (station_id, date, hour), cleaned once for all jobs."""
    return shared_table(spark, "cleaned", table_path(tables_dir, "bike_hours"),
                        lambda: cleaned_readings(raw_readings(spark, tables_dir)))


def functioning(df: DataFrame) -> DataFrame:
    """Rows of days when the service ran; non-functioning rows are structural zeros."""
    return df.filter(F.col("functioning_day") == "Yes")


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functioning cleaned rows with ``sample`` from the default MD5 split of the key."""
    return hash_split(functioning(cleaned(spark, tables_dir)), KEY, TRAIN_FRAC, MODULO,
                      bucket_col=None)


def stored_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split rows, stored by ``sample`` and shared by training and evaluation."""
    return shared_table(spark, "split", table_path(tables_dir, "bike_hours"), lambda: split_rows(spark, tables_dir),
                        partition_by=["sample"])


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_split(spark, tables_dir).filter(F.col("sample") == "train")
