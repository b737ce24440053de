"""Exact duplicates of texts, with frequent texts split off from the shuffle.

Texts are compared by the SHA-256 of their form with A-Z in lower case.  A digest
that many rows share would send all of them to one task.  Misra-Gries counters
therefore find the frequent digests first; the group of each is then counted
exactly, and as there can only be a fixed number of them, these groups are broadcast
and their rows never shuffled.  The other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandspark.llm.common import documents, identified, stored, without
from demandspark.llm.words import text_slices

COUNTERS = 4096


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        lower = pc.ascii_lower(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array([hashlib.sha256(t.as_buffer()).digest() for t in lower], pa.binary())],
            ["id", "digest"])


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them all that make up over ``2 / counters`` of the rows.

    Each task keeps ``counters`` Misra-Gries counters.  A counter falls short of the
    true count by less than ``rows / counters``, and all counters together never
    exceed the number of rows, which bounds how many sums can reach the threshold.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: Counter = Counter()
        for batch in batches:
            for pair in batch.column("digest").value_counts().to_pylist():
                kept[pair["values"]] += pair["counts"]
            if len(kept) > counters:
                least = sorted(kept.values(), reverse=True)[counters]
                kept = Counter({k: n - least for k, n in kept.items() if n > least})
        yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.binary()), pa.array(kept.values(), pa.int64())],
                                         ["digest", "seen"])

    rows = digests.count()
    return (digests.select("digest").mapInArrow(summarise, "digest binary, seen long")
            .groupBy("digest").agg(F.sum("seen").alias("seen"))
            .filter(F.col("seen") >= max(2.0, rows / counters)).select("digest"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 counters: int = COUNTERS) -> DataFrame:
    """``(id, digest, keep_id, group_size)`` for every row with an id.

    Rows are in one group when their texts are equal but for the case of A-Z; a
    missing text equals an empty one.  ``keep_id`` is the largest id of the group.
    Rows that repeat an id are counted singly and share the id's decision.
    """
    digests = stored(identified(docs, id_col, text_col).mapInArrow(_digest, "id long, digest binary"), "digests")
    frequent = frequent_digests(digests, counters)
    winners = stored(digests.join(F.broadcast(frequent), "digest", "left_semi")
                     .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "winners")
    hot = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumns({"keep_id": F.max("id").over(group), "group_size": F.count("*").over(group)}))
    return hot.unionByName(rest).select("id", "digest", "keep_id", "group_size")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays, the size of its group and the digest of its text."""
    return exact_groups(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    return without(docs, "doc_id", exact_groups(docs).filter("id <> keep_id").select("id"))
