"""Streaming jobs that run until they have consumed what their source table holds now.

Each job keeps its state and its result under the shared folder, in one place for each
source.  Running it again resumes there: only files that have arrived since are read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from demandspark.operators.upsert import read_partitioned
from demandspark.schema import CLEAN_COLUMNS
from demandspark.session import shared_dir
from demandspark.sources.tables import read_table, table_path
from demandspark.streaming.feeds import start_feed_stream
from demandspark.streaming.late import LATE_COLUMNS, start_late_totals
from demandspark.streaming.readings import StreamPaths, source_stream, start_cleaning_stream


#: Files read in one micro-batch, so that a backlog is worked off in steps.
MAX_FILES = 200


def _table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int = MAX_FILES) -> DataFrame:
    """The table's files as a stream; a table is one parquet file or a folder of part files."""
    location = table_path(tables_dir, name)
    schema = spark.read.parquet(location).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    store = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if store.getFileStatus(path).isDirectory():
        return source_stream(spark, location, schema, max_files_per_trigger=max_files)
    return source_stream(spark, tables_dir, schema, glob=f"{name}.parquet", max_files_per_trigger=max_files)


def _stream_paths(spark: SparkSession, job: str, tables_dir: str) -> StreamPaths:
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return StreamPaths(f"{shared_dir(spark)}/demandspark/{job}/{source}")


def stream_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the readings stream into the cleaned table; return that table once caught up."""
    paths = _stream_paths(spark, "stream-clean", tables_dir)
    start_cleaning_stream(spark, _table_stream(spark, tables_dir, "bike_hours"), paths).awaitTermination()
    return read_partitioned(spark, paths.cleaned, CLEAN_COLUMNS)


def stream_city_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain rented-bike totals per city, date and hour from the readings stream."""
    paths = _stream_paths(spark, "stream-totals", tables_dir)
    start_cleaning_stream(spark, _table_stream(spark, tables_dir, "bike_hours"), paths,
                          with_totals=True).awaitTermination()
    return read_partitioned(spark, paths.totals,
                            ["city_code", "date", "hour", "total", "stations", "functioning_stations"])


def stream_city_hourly_totals_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals per city and hour when the hour's window closed, and what readings that came later change."""
    paths = _stream_paths(spark, "stream-late", tables_dir)
    start_late_totals(spark, _table_stream(spark, tables_dir, "bike_hours"), paths).awaitTermination()
    return read_partitioned(spark, paths.totals, LATE_COLUMNS)


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the deliveries stream into the readings table; return it once caught up."""
    paths = _stream_paths(spark, "stream-feeds", tables_dir)
    stations = read_table(spark, tables_dir, "stations")
    start_feed_stream(spark, _table_stream(spark, tables_dir, "feed_files"), stations, paths).awaitTermination()
    return read_partitioned(spark, paths.cleaned, CLEAN_COLUMNS)
