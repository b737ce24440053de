"""Streams over hourly readings: continuous cleaning and city-hour totals."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from demandspark.operators.cleaning import clean_readings, valid_readings
from demandspark.operators.upsert import merge_latest, table_exists
from demandspark.schema import KEY

ORDER = ("ingested_at", "reading_id")


@dataclass
class StreamPaths:
    """Where a stream keeps its checkpoint, tables and per-batch staging."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def totals(self) -> str:
        return f"{self.root}/city_hour_totals"

    def staging(self, epoch: int) -> str:
        return f"{self.root}/staging/{epoch}-{uuid.uuid4().hex[:8]}"


def source_stream(spark: SparkSession, source_dir: str, schema: StructType, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New parquet files under ``source_dir`` as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def city_hour_totals(cleaned: DataFrame) -> DataFrame:
    """Rentals, stations and functioning stations per (city, date, hour); a station has one cleaned row an hour."""
    return cleaned.groupBy("city_code", "date", "hour").agg(
        F.sum("rented_bike_count").alias("total"), F.count("station_id").alias("stations"),
        F.count(F.when(F.col("functioning_day") == "Yes", F.col("station_id"))).alias("functioning_stations"))


def clean_batch(spark: SparkSession, batch: DataFrame, epoch: int, paths: StreamPaths,
                with_totals: bool = False) -> None:
    """Clean one micro-batch, quarantine its invalid rows and upsert the valid ones.

    With ``with_totals``, the city-hour totals of every date the batch touched
    are recomputed from the cleaned table, so a correction replaces the earlier
    reading in the totals instead of being added to it.
    """
    result = clean_readings(batch)
    result.quarantine.write.mode("overwrite").parquet(f"{paths.quarantine}/batch={epoch}")
    merge_latest(spark, result.clean, paths.cleaned, paths.staging(epoch), KEY, ORDER, together=("date", "hour"))
    if with_totals and table_exists(spark, paths.cleaned):
        touched = valid_readings(batch).select("date").distinct()
        current = spark.read.parquet(paths.cleaned).join(touched, "date", "left_semi")
        totals = city_hour_totals(current).hint("rebalance", "date")
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(paths.totals))


def start_cleaning_stream(spark: SparkSession, stream: DataFrame, paths: StreamPaths,
                          with_totals: bool = False, available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream (optionally maintaining city-hour totals)."""
    writer = (stream.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, epoch: clean_batch(spark, df, epoch, paths, with_totals)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
