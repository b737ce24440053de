"""Stream over delivered CSV files: parse, validate and upsert as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandspark.operators.upsert import merge_latest
from demandspark.plans.feed_jobs import ingest_deliveries, stage_lines
from demandspark.schema import KEY
from demandspark.streaming.readings import ORDER, StreamPaths


def ingest_batch(spark: SparkSession, files: DataFrame, epoch: int, paths: StreamPaths,
                 stations: DataFrame) -> None:
    """Parse one micro-batch of files; rejected files yield no lines, invalid lines are
    quarantined, and valid readings are upserted (a later delivery replaces an earlier one)."""
    staging = paths.staging(epoch)
    lines = stage_lines(spark, files, f"{staging}/lines")
    clean, quarantine = ingest_deliveries(lines, stations)
    quarantine.write.mode("overwrite").parquet(f"{paths.quarantine}/batch={epoch}")
    merge_latest(spark, clean, paths.cleaned, f"{staging}/merge", KEY, ORDER, together=("date", "hour"))


def start_feed_stream(spark: SparkSession, stream: DataFrame, stations: DataFrame, paths: StreamPaths,
                      available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, epoch: ingest_batch(spark, df, epoch, paths, stations)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
