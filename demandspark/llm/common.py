"""What the text operators share: reading their two input columns and storing intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.session import run_dir
from demandspark.sources.tables import read_table

#: Eight bytes each, so a broadcast stays far below the memory of a task.
BROADCAST_IDS = 1_000_000


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text)`` of the rows that have an id; a missing text counts as empty.

    Only these two columns are read, so further columns of any name do no harm.
    Rows without an id cannot be referred to in a result and are left out.
    """
    return (docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
            .filter(F.col("id").isNotNull()))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    This cuts the lineage: what has been computed survives the loss of executors
    and is not computed again by each later use.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id is in the single column of ``dropped``; all columns stay as they are.

    Up to ``BROADCAST_IDS`` ids go to the documents; more are joined by a shuffle.  Rows without an id stay.
    """
    gone = stored(dropped.toDF("_dropped_id"), "dropped")
    if gone.count() <= BROADCAST_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, docs[f"`{id_col}`"] == gone["_dropped_id"], "left_anti")
