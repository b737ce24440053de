"""City-hour totals as they stood when an hour's window closed, and what late readings change.

An hour's window closes a fixed time after the hour has ended.  Whether a reading is late
depends on its own arrival time alone, so batch sizes, the order of rows and restarts
don't matter.  The state is a table with the latest punctual reading of each station and
hour and all late ones, which are few; repeated readings replace themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandspark.operators.cleaning import valid_readings
from demandspark.operators.upsert import merge_latest
from demandspark.schema import KEY
from demandspark.streaming.readings import ORDER, StreamPaths

#: Hours from the end of an hour until its window closes.
OPEN_HOURS = 24
LATE_COLUMNS = ("city_code", "date", "hour", "closed_total", "final_total", "change", "late_readings")


def reading_versions(raw: DataFrame, open_hours: int = OPEN_HOURS) -> DataFrame:
    """The valid readings with ``late`` and, if they are, their own id as ``late_id`` (0 for punctual ones).

    ``date`` and ``hour`` are read as UTC.  A reading without an arrival time is punctual.
    """
    closes = F.unix_date("date").cast("long") * 86_400 + (F.col("hour") + 1 + open_hours) * 3_600
    late = F.coalesce(F.unix_micros("ingested_at") > closes * 1_000_000, F.lit(False))
    return valid_readings(raw).select(
        *KEY, "city_code", "rented_bike_count", *ORDER, late.alias("late"),
        F.when(late, F.col("reading_id")).otherwise(0).alias("late_id"))


def closed_and_final_totals(versions: DataFrame) -> DataFrame:
    """Rentals per city and hour from the punctual readings and from all, one reading per station each."""
    order = F.struct(*ORDER)
    stations = versions.groupBy(*KEY).agg(
        F.max_by(F.struct("city_code", "rented_bike_count"), order).alias("last"),
        F.max_by("rented_bike_count", F.when(~F.col("late"), order)).alias("closed"),
        F.count(F.when(F.col("late"), F.col("late_id"))).alias("late"))
    closed, final = F.coalesce(F.sum("closed"), F.lit(0)), F.sum("last.rented_bike_count")
    return stations.groupBy(F.col("last.city_code").alias("city_code"), "date", "hour").agg(
        closed.alias("closed_total"), final.alias("final_total"), (final - closed).alias("change"),
        F.sum("late").alias("late_readings"))


def late_batch(spark: SparkSession, batch: DataFrame, epoch: int, paths: StreamPaths) -> None:
    """Merge one micro-batch into the state and renew the totals of the dates that it touches."""
    staging = paths.staging(epoch)
    merge_latest(spark, reading_versions(batch), paths.cleaned, staging, (*KEY, "late", "late_id"), ORDER)
    touched = spark.read.parquet(f"{staging}/batch").select("date").distinct()
    if touched.isEmpty():
        return
    totals = closed_and_final_totals(spark.read.parquet(paths.cleaned).join(touched, "date", "left_semi"))
    (totals.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(paths.totals))


def start_late_totals(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> StreamingQuery:
    """Work off what the stream holds now; a later start resumes after the last complete batch."""
    return (stream.writeStream.option("checkpointLocation", paths.checkpoint)
            .foreachBatch(lambda df, epoch: late_batch(spark, df, epoch, paths)).trigger(availableNow=True).start())
