"""Documents that hold passages of a benchmark, found by SimHash windows.

A document is read through windows as long as the benchmark's items, which begin at
five-word shingles that some item of that length has.  Nothing is lost by that: moving
a similar window on to its next such shingle only drops words that the item lacks.
Windows and items get 64-bit SimHash fingerprints.  Two fingerprints that differ in at
most ``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks, so an index of the
items by block finds all of them.  The candidates' shingles, weighted by how often they
occur, are then compared exactly.

All of this is made of built-in functions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.common import documents, identified, stored, without
from demandspark.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
#: Windows at 75 per cent similarity differ from the item in 11 of 64 bits on average; 23 is four deviations more.
RADIUS = 23
#: Index tables up to this many rows are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _words(texts: DataFrame) -> DataFrame:
    """``(id, words)`` in lower case, of texts with at least one shingle."""
    split = F.split(F.regexp_replace(F.lower("text"), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""), r"[\x20\x09-\x0D]+")
    return texts.select("id", split.alias("words")).filter(F.size("words") >= SHINGLE)


def _shingles(words: DataFrame) -> DataFrame:
    """A row for each shingle with its hash and place; the words stay in reach for later slices."""
    at = words.select("*", F.posexplode("words").alias("start", "word")).drop("word")
    return (at.filter(F.col("start") <= F.size("words") - SHINGLE)
            .withColumn("shingle", F.xxhash64(*(F.get("words", F.col("start") + k) for k in range(SHINGLE)))))


def _hashes(words: Column) -> Column:
    """The hashes of all shingles of a window's words, in order."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                       lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the 64-bit SimHash of the array ``hashes``.

    A bit is set when more than half of the hashes have it.  One sum counts two bits,
    32 places apart, so that 32 sums do for all of them.
    """
    pair = F.lit((1 << 32) + 1)
    ones = (windows.select(*keys, F.explode("hashes").alias("h")).groupBy(*keys)
            .agg(F.count("*").alias("n"), *(F.sum(F.shiftrightunsigned("h", k).bitwiseAND(pair)).alias(f"s{k}")
                                            for k in range(32))))
    low = (F.when(F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("n"), F.lit(1 << k)).otherwise(F.lit(0))
           for k in range(32))
    high = (F.when(F.shiftrightunsigned(f"s{k}", 32) * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), k + 32))
            .otherwise(F.lit(0).cast("long")) for k in range(32))
    bits = reduce(lambda a, b: a.bitwiseOR(b), [x.cast("long") for x in (*low, *high)])
    return ones.select(*keys, bits.alias("fingerprint"))


def _masks(blocks: int) -> list[int]:
    """64 bits cut into blocks of nearly equal width, as signed numbers."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _blocks(masks: list[int]) -> Column:
    """An index key for each block of the fingerprint."""
    return F.explode(F.array(*(F.struct(F.lit(k).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for k, m in enumerate(masks)))).alias("key")


def _small(table: DataFrame) -> bool:
    return table.count() <= BROADCAST_ROWS


def _bounded(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if _small(table) else table


def _windows(words: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(id, start, length, shingle, hashes)`` of the windows that begin at a shingle in ``anchors``, which has each with a length.

    Anchors that all tasks can hold meet the texts where these are.  More of them are joined by
    a shuffle that carries places and shingles only; each text then is fetched once.
    """
    place = ["id", "start", "length", "shingle"]
    if _small(anchors):
        windows = (_shingles(words).join(F.broadcast(anchors), "shingle")
                   .select(*place, F.expr("slice(words, start + 1, length)").alias("window")))
        return windows.select(*place, _hashes(F.col("window")).alias("hashes")).distinct()
    row = ["id", "version"]  # an id can have several texts
    words = words.withColumn("version", F.xxhash64("words"))
    places = (_shingles(words).select(*row, "start", "shingle").join(anchors, "shingle").distinct().groupBy(*row)
              .agg(F.collect_list(F.struct("start", "length", "shingle")).alias("places")))
    hashed = words.dropDuplicates(row).select(*row, _hashes(F.col("words")).alias("all"))
    found = hashed.join(places, row).select("id", "all", F.explode("places").alias("at")).select("id", "all", "at.*")
    return found.select(*place, F.expr(f"slice(all, start + 1, length - {SHINGLE - 1})").alias("hashes")).distinct()


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, item_id, similarity, start, length)`` of each document and benchmark item that it holds.

    A passage counts when its five-word shingles, with their numbers, share at least 75
    per cent of their union with the item's.  The row describes the most similar window,
    the first one of equals; ``start`` and ``length`` count words.  Items and texts of
    fewer than five words, missing ones included, have no shingle and are never found.
    """
    items = _words(identified(benchmark, item_col, item_text_col)).select(
        F.col("id").alias("item_id"), "words", F.size("words").alias("length"))
    items = stored(items.select("item_id", "length", _hashes(F.col("words")).alias("hashes")).distinct(), "items")
    anchors = stored(items.select("length", F.explode("hashes").alias("shingle")).distinct(), "anchors")
    windows = stored(_windows(_words(identified(docs, id_col, text_col)), anchors), "windows")

    masks = _masks(RADIUS + 1)
    place = ["id", "start", "length", "shingle"]
    index = fingerprints(items, ["item_id", "length"]).join(
        items.select("item_id", F.explode("hashes").alias("shingle")).distinct(), "item_id")
    index = stored(index.select("item_id", "length", "shingle", F.col("fingerprint").alias("item_print"), _blocks(masks)),
                   "item-index")
    apart = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    first_equal = F.coalesce(*(F.when(apart.bitwiseAND(F.lit(m)) == 0, F.lit(k)) for k, m in enumerate(masks)))
    candidates = (fingerprints(windows, place).select(*place, "fingerprint", _blocks(masks))
                  .join(_bounded(index), ["length", "shingle", "key"])
                  .filter((F.bit_count(apart) <= RADIUS) & (first_equal == F.col("key.block")))
                  .select("id", "start", "length", "item_id"))

    spot = ["id", "start", "length", "item_id"]
    counted = (candidates.join(windows.select("id", "start", "length", "hashes"), ["id", "start", "length"])
               .select(*spot, F.size("hashes").alias("n"), F.explode("hashes").alias("h"))
               .groupBy(*spot, "n", "h").agg(F.count("*").alias("k")))
    weights = (items.select("item_id", F.size("hashes").alias("item_n"), F.explode("hashes").alias("h"))
               .groupBy("item_id", "item_n", "h").agg(F.count("*").alias("item_k")))
    shared = (counted.join(_bounded(weights), ["item_id", "h"]).groupBy(*spot, "n", "item_n")
              .agg(F.sum(F.least("k", "item_k")).alias("common")))
    union = F.col("n") + F.col("item_n") - F.col("common")
    return (shared.filter(100 * F.col("common") >= PERCENT * union)
            .groupBy("id", "item_id")
            .agg(F.max(F.struct((F.col("common") / union).alias("similarity"), (-F.col("start")).alias("before"),
                                "length")).alias("best"))
            .select("id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), "best.length"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item that it holds, with the passage's place and similarity."""
    return benchmark_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")).withColumnRenamed(
        "id", "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    found = benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return without(docs, "doc_id", found.select("id").distinct())
