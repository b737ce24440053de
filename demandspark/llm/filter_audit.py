"""How five text filters interact: what each removes in every order in which they can be applied.

A document fails

* A with fewer than 200 words,
* B when fewer than half of its words are distinct,
* C when over 2 per cent of its code points are capitals A-Z,
* D when it holds one of ``#$%&*|``,
* E when its text equals that of a document with a smaller id.

A finite-state transducer reads the UTF-8 bytes of many texts at once: a table gives,
for each state (between words, inside a word) and class of byte, what the byte counts
as.  The word spans that it finds go into a hash table, which compares the bytes of
equal hashes and so tells how many words of a text are distinct.

Documents are then counted by the set of filters that they fail.  There are only 32
such sets, so the 120 orders are worked out on the counts and not on documents.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandspark.llm.common import documents
from demandspark.llm.words import mixed, text_slices
from demandspark.sources.tables import read_table

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITAL_PERCENT, SYMBOLS = 200, 50, 2, b"#$%&*|"

SPACE, CAPITAL, SYMBOL, CONTINUATION, OTHER = range(5)
WORD, WORD_END, CAPITALS, POINT, SYMBOL_SEEN = 1, 2, 4, 8, 16


def _classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[0x80:0xC0] = CONTINUATION
    table[ord("A"):ord("Z") + 1] = CAPITAL
    table[list(SYMBOLS)] = SYMBOL
    table[[0x20, *range(0x09, 0x0E)]] = SPACE
    return table


def _outputs() -> np.ndarray:
    """What a byte counts as, by the state before it (0 between words, 1 inside a word) and its class."""
    table = np.full((2, 5), POINT, np.uint8)
    table[:, CONTINUATION] = 0
    table[:, CAPITAL] |= CAPITALS
    table[:, SYMBOL] |= SYMBOL_SEEN
    table[0, [CAPITAL, SYMBOL, CONTINUATION, OTHER]] |= WORD
    table[1, SPACE] |= WORD_END
    return table


CLASS_OF, OUTPUT = _classes(), _outputs()
MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([1], np.full(n, base, np.uint64))), dtype=np.uint64)


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each span of bytes is the first of its kind among the spans of its owner.

    All spans enter an open-addressing table together.  In each turn every span looks
    at one slot: it takes the slot if that is free, stops if the slot holds the same
    bytes of the same owner, and else moves on to the next slot.
    """
    first = np.zeros(len(starts), bool)
    size = ends - starts
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))      # the eight bytes from each place on
    head = eight[starts] & (np.uint64(2**64 - 1) >> (np.uint64(8) * (8 - np.minimum(size, 8)).astype(np.uint64)))
    tail = eight[np.maximum(ends - 8, starts)] * (size > 8)
    whole = head ^ mixed(tail + size.astype(np.uint64))
    long = np.flatnonzero(size > 16)
    if len(long):                                   # the bytes between head and tail count, too
        power = _powers(MULTIPLIER, len(data))
        inverse = _powers(pow(MULTIPLIER, -1, 2**64), len(data))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * power[:-1], dtype=np.uint64)))
        whole[long] ^= (sums[ends[long]] - sums[starts[long]]) * inverse[starts[long]]

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        equal = ((whole[a] == whole[b]) & (owner[a] == owner[b]) & (size[a] == size[b])
                 & (head[a] == head[b]) & (tail[a] == tail[b]))
        unsure = np.flatnonzero(equal & (size[a] > 16) & (a != b))
        if len(unsure):
            length = size[a[unsure]]
            begin = np.cumsum(length) - length
            within = np.arange(length.sum()) - np.repeat(begin, length)
            differ = data[np.repeat(starts[a[unsure]], length) + within] != data[np.repeat(starts[b[unsure]], length) + within]
            equal[unsure] = ~np.logical_or.reduceat(differ, begin)
        return equal

    slots = 1 << int(2 * len(starts) + 1).bit_length()
    table = np.full(slots, -1, np.int64)
    slot = (mixed(whole + owner.astype(np.uint64) * np.uint64(MULTIPLIER)) & np.uint64(slots - 1)).astype(np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slot[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        holder = table[at]
        first[waiting[holder == waiting]] = True
        waiting = waiting[~same(waiting, holder)]
        slot[waiting] = (slot[waiting] + 1) & (slots - 1)
    return first


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, distinct words, capitals A-Z, code points and symbols."""
    closed = pc.binary_join_element_wise(texts, "", " ")        # a space ends the last word of each text
    bounds = np.frombuffer(closed.buffers()[1], np.int32)[closed.offset:closed.offset + len(closed) + 1].astype(np.int64)
    data = np.frombuffer(closed.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds -= bounds[0]
    kind = CLASS_OF[data]
    inside = np.concatenate(([False], kind[:-1] != SPACE))
    out = OUTPUT[inside.view(np.uint8), kind]

    def per_text(flag: int) -> np.ndarray:
        return np.add.reduceat((out & flag) > 0, bounds[:-1], dtype=np.int64)

    words = per_text(WORD)
    owner = np.repeat(np.arange(len(texts)), words)
    first = distinct_spans(data, np.flatnonzero(out & WORD), np.flatnonzero(out & WORD_END), owner)
    return {"words": words, "distinct": np.bincount(owner[first], minlength=len(texts)), "capitals": per_text(CAPITALS),
            "points": per_text(POINT) - 1, "symbols": per_text(SYMBOL_SEEN)}


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        n = text_counts(part.column("text"))
        fails = ((n["words"] < LEAST_WORDS) * 1 + (100 * n["distinct"] < LEAST_DISTINCT_PERCENT * n["words"]) * 2
                 + (100 * n["capitals"] > MOST_CAPITAL_PERCENT * n["points"]) * 4 + (n["symbols"] > 0) * 8)
        digests = [hashlib.sha256(t.as_buffer()).digest() for t in part.column("text")]
        yield pa.RecordBatch.from_arrays([part.column("id"), part.column("part"), pa.array(digests, pa.binary()),
                                          pa.array(fails, pa.int32())], ["id", "part", "digest", "fails"])


def failing_sets(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(part, fails, n, good, toxic)``: documents of a part that fail exactly the filters whose bits ``fails`` has.

    ``good`` and ``toxic`` count those that ``labels`` marks so.  A missing text or part
    counts as empty, and rows without an id are left out.  Of rows that share the smallest
    id of a text none fails E.  Copies of a text are counted before they meet, so a text
    that a third of all documents share takes no more work than another.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                        F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")).filter("id is not null")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "digest", "fails", "good", "toxic"]
    judged = (texts.mapInArrow(_judge, "id long, part string, digest binary, fails int").join(marks, "id", "left")
              .fillna(0, ["good", "toxic"]).groupBy("id", *kind).agg(F.count("*").alias("n")))
    copies = (judged.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("least"))
              .withColumn("first", F.min("least.id").over(Window.partitionBy("digest")) == F.col("least.id"))
              .withColumn("originals", F.when(F.col("first"), F.col("least.n")).otherwise(0)))
    repeated = 1 << FILTERS.index("E")
    both = F.inline(F.array(F.struct(F.col("fails"), F.col("originals").alias("n")),
                            F.struct((F.col("fails") + repeated).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))))
    return (copies.select("part", "good", "toxic", both).groupBy("part", "fails")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def order_effects(sets: DataFrame) -> DataFrame:
    """For each part, order of the filters and step in it, what the step's filter does; see :func:`filter_interactions`."""
    bit = {f: 1 << k for k, f in enumerate(FILTERS)}
    steps = [f"({''.join(order)!r}, {k + 1}, {bit[f]}, {sum(bit[g] for g in order[:k])})"
             for order in itertools.permutations(FILTERS) for k, f in enumerate(order)]
    each = F.expr(f"inline(array({', '.join(f'struct{s}' for s in steps)})) as (filter_order, step, bit, before)")
    failed, earlier = (F.col("fails").bitwiseAND(F.col(c)) > 0 for c in ("bit", "before"))

    def total(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    removed = failed & ~earlier
    share = F.lit(len(steps) // len(FILTERS)) / F.bit_count("fails")  # orders in which this is the first filter to be failed
    return sets.select("*", each).groupBy("part", "filter_order", "step").agg(
        total(~failed & ~earlier).alias("kept"), total(removed).alias("removed"), total(failed & earlier).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"), total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(failed, (F.col("n") * share).cast("long")).otherwise(0)).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of every filter at every place of every order, for each source of documents.

    Counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    its filter but went earlier), ``unique_fails`` (fail no other filter), ``good_lost``
    and ``toxic_lost`` (removed, with that label).  ``shapley`` is what the filter removes
    in all 120 orders together.  An empty table gives no rows.
    """
    return order_effects(failing_sets(documents(spark, tables_dir), read_table(spark, tables_dir, "labels")))
