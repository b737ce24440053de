"""Session set-up and the shared work folder.

Jobs that persist intermediate tables (cleaned readings, the split table, merge
targets, stream checkpoints) write them under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``, so that every executor can read them back and
lineage can be cut safely.  The folder is read from the session; a job on a cluster
never invents a machine-local one.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "demandspark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC as session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A session that runs on one machine gets a new folder there when it names none.
    A cluster's session must name one: ``RuntimeError`` is raised rather than falling
    back to a folder that only one machine can see.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        value = tempfile.mkdtemp(prefix="demandspark-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/demandspark/{name}/{stamp}-{uuid.uuid4().hex[:10]}"
