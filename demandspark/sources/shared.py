"""Tables that jobs share: what one job has derived from a source, the next one reads.

A shared table belongs to the exact files of its source: their paths, sizes and times of
change are part of its name, so a changed source gets a new table.  Each attempt writes
to a folder of its own and only then adds a line to the list of complete ones.  Readers
only follow that list, so they never see half a table, and two jobs that build the same
table at once do each other no harm.

Model parameters are kept the same way, as lines of a small table; the latest line of a
model counts.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.session import shared_dir


def files_key(spark: SparkSession, path: str) -> str:
    """A name for the present files of a table; it changes when a file does."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length", F.unix_micros("modificationTime")).collect())
    return hashlib.sha256(repr(sorted(map(tuple, files))).encode()).hexdigest()[:24]


def _lines(spark: SparkSession, path: str) -> list[str]:
    try:
        return [r[0] for r in spark.read.text(path).collect()]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _add_line(spark: SparkSession, path: str, line: str) -> None:
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(path)


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Tables with up to ``most`` partition folders are written as the rows come.

    Otherwise Spark sorts each task's rows by folder first, and so holds all of them at once.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_table(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame],
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """The table ``name`` derived from the files at ``source``; built only if no job has done so before."""
    folder = f"{shared_dir(spark)}/demandspark/shared/{name}-{files_key(spark, source)}"
    complete = _lines(spark, f"{folder}/complete")
    if not complete:
        df, attempt = build(), uuid.uuid4().hex
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        with unsorted_partitions(spark):
            writer.parquet(f"{folder}/{attempt}")
        _add_line(spark, f"{folder}/complete", json.dumps({"folder": attempt, "columns": df.columns}))
        complete = _lines(spark, f"{folder}/complete")
    table = json.loads(min(complete))
    return spark.read.parquet(f"{folder}/{table['folder']}").select(*table["columns"])


def _parameters_path(spark: SparkSession, source: str) -> str:
    return f"{shared_dir(spark)}/demandspark/parameters/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:24]}"


def save_parameters(spark: SparkSession, source: str, model: str, parameters: dict) -> None:
    """Make ``parameters`` the current ones of ``model`` for data from ``source``."""
    path = _parameters_path(spark, source)
    version = 1 + max((json.loads(line)["version"] for line in _lines(spark, path)), default=0)
    _add_line(spark, path, json.dumps({"version": version, "model": model, "parameters": parameters}))


def load_parameters(spark: SparkSession, source: str, model: str) -> dict | None:
    """The current parameters of ``model``, or None if none have been saved."""
    saved = [entry for line in _lines(spark, _parameters_path(spark, source))
             if (entry := json.loads(line))["model"] == model]
    return max(saved, key=lambda e: (e["version"], json.dumps(e)))["parameters"] if saved else None
