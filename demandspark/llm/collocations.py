"""Collocations: phrases of two to five words that occur more often than their parts suggest.

A phrase can only be frequent if the two phrases that it has when its last or its
first word is left out are frequent.  So phrases of one more word are pairs of
frequent phrases that start one word apart, and are counted round by round:

1. Every phrase of the last round has a 64-bit id; the most frequent ones are ranked.
2. Pairs of ranked phrases have an address in a square of ranks.  The square is cut
   into tiles, and tiles in which many pairs fall are counted in a dense array.
3. All other pairs are sorted and counted as coordinates.
4. Spark adds up what the tasks counted; the frequent pairs are the next round's phrases.

What tasks are told about a round does not grow with the data: the ranked ids, and a
bitmap of fixed size that has a bit for each frequent phrase.  An infrequent phrase may
share such a bit; it is then counted in vain and dropped by its exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandspark.llm.common import documents, stored
from demandspark.llm.words import hash_strings, mixed, text_slices

LEAST_COUNT, LONGEST, MOST_PER_LANG = 100, 5, 2000
BREAKS = r"[.,;:!?\n-\r]"
BITMAP_BITS = 26
RANKED, TILE = 2048, 512
PAIRS_AT_ONCE = 1 << 20
SLICE_BYTES = 1 << 20
RANKING_SALTS = 64


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of the phrase made of two that start one word apart."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _word_ids(langs: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _joined(langs, words)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray, pa.Array]:
    """For each token of a slice its place among the distinct tokens, those, and likewise for its language.

    A lone full stop, which no word can be, stands for the end of a piece of text.
    """
    closed = pc.binary_join_element_wise(part.column("text"), "", ".")
    lists = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(closed), BREAKS, " . "))
    tokens = lists.flatten()
    filled = pc.greater(pc.binary_length(tokens), 0)              # white space at an end leaves ''
    of_text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))[filled.to_numpy(zero_copy_only=False)]
    words, langs = tokens.filter(filled).dictionary_encode(), part.column("lang").dictionary_encode()
    return (words.indices.to_numpy().astype(np.int64), words.dictionary,
            langs.indices.to_numpy().astype(np.int64)[of_text], langs.dictionary)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        word, words, lang, langs = _tokens(part)
        counts = np.bincount(lang * len(words) + word, minlength=1)
        counts[np.flatnonzero(pc.equal(words, ".").to_numpy(zero_copy_only=False))[:1]
               + np.arange(len(langs)) * len(words)] = 0
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([langs.take(pa.array(seen // len(words))), words.take(pa.array(seen % len(words))),
                                          pa.array(counts[seen])], ["lang", "word", "a"])


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = _word_ids(hash_strings(batch.column("lang")), hash_strings(batch.column("word")))
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), *batch.columns], ["id", *batch.schema.names])


def _with_pair_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield pa.RecordBatch.from_arrays([pa.array(_joined(left, right).view(np.int64)), *batch.columns],
                                         ["id", *batch.schema.names])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each id; its size is fixed."""
    place = F.shiftrightunsigned("id", 64 - BITMAP_BITS + 6).alias("place")
    words = (phrases.groupBy(place).agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits")).toPandas())
    out = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    out[words["place"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _has(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    word = bitmap[(ids >> np.uint64(64 - BITMAP_BITS + 6)).astype(np.int64)]
    return (word >> (ids & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_pairs(left: np.ndarray, right: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs; ``ranked`` has the most frequent ids, the first one first."""
    order = np.argsort(ranked)
    known = ranked[order]

    def rank(ids: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.full(len(ids), RANKED)
        at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
        return np.where(known[at] == ids, order[at], RANKED)

    side = RANKED // TILE
    a, b = rank(left), rank(right)
    tile = np.where((a < RANKED) & (b < RANKED), a // TILE * side + b // TILE, side * side)
    dense = np.append(np.bincount(tile, minlength=side * side + 1)[:-1] >= TILE * TILE // 16, False)
    found = []
    for t in np.flatnonzero(dense):
        inside = tile == t
        counts = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE)
        cell = np.flatnonzero(counts)
        found.append((ranked[t // side * TILE + cell // TILE], ranked[t % side * TILE + cell % TILE], counts[cell]))
    rest = ~dense[tile]
    left, right = left[rest], right[rest]
    _, first, counts = np.unique(_joined(left, right), return_index=True, return_counts=True)
    found.append((left[first], right[first], counts))
    return tuple(map(np.concatenate, zip(*found)))


def _count_round(bitmaps: list, ranked: np.ndarray):
    """Count the pairs of frequent phrases that start one word apart; there is a bitmap for each earlier round."""
    def phrases(part: pa.RecordBatch) -> np.ndarray:
        """The id of the phrase that starts at each token, or 0 where it is infrequent or passes the end of a piece."""
        word, known, lang, langs = _tokens(part)
        ids = _word_ids(hash_strings(langs)[lang], hash_strings(known)[word])
        ids[pc.equal(known, ".").to_numpy(zero_copy_only=False)[word] | ~_has(bitmaps[0].value, ids)] = 0
        for frequent in bitmaps[1:]:
            both = (ids[:-1] != 0) & (ids[1:] != 0)
            ids = np.where(both, _joined(ids[:-1], ids[1:]), np.uint64(0))
            ids[~_has(frequent.value, ids)] = 0
        return ids

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            pairs = [np.concatenate(side) for side in zip(*waiting)]
            waiting.clear()
            left, right, n = count_pairs(*pairs, ranked)
            return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)],
                                              ["left", "right", "a"])

        waiting, size = [], 0
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids = phrases(part)
            both = (ids[:-1] != 0) & (ids[1:] != 0)
            waiting.append((ids[:-1][both], ids[1:][both]))
            size += len(waiting[-1][0])
            if size >= PAIRS_AT_ONCE:
                yield counted()
                size = 0
        if size:
            yield counted()

    return count


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT,
                     longest: int = LONGEST) -> list[DataFrame]:
    """For each length from 1 on, the phrases that occur at least ``least`` times in a language.

    Columns: ``id, lang, phrase, a`` (how often it occurs), ``firsts`` and ``lasts`` (how often
    its first and its last 1, 2, ... words occur), ``n`` (all words of the language), and from
    two words on ``left`` and ``right``, the phrases without the last and without the first word.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word string, a long").groupBy("lang", "word").agg(F.sum("a").alias("a"))
    words = stored(words.groupBy("lang", F.when(F.col("a") >= least, F.col("word")).alias("word")).agg(F.sum("a").alias("a")),
                   "words")                                        # infrequent words are only needed in total
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    found = stored(words.filter("word is not null").mapInArrow(_with_ids, "id long, lang string, word string, a long"), "words")
    rounds = [found.join(F.broadcast(totals), "lang").select("id", "lang", F.col("word").alias("phrase"), "a",
                                                F.array("a").alias("firsts"), F.array("a").alias("lasts"), "n")]
    bitmaps = [spark.sparkContext.broadcast(_bitmap(found))]
    while len(rounds) < longest:
        ranked = np.array([r[0] for r in found.orderBy(F.desc("a"), "id").limit(RANKED).select("id").collect()], np.int64)
        pairs = (texts.mapInArrow(_count_round(bitmaps, ranked.view(np.uint64)), "left long, right long, a long")
                 .groupBy("left", "right").agg(F.sum("a").alias("a")).filter(F.col("a") >= least))
        found = stored(pairs.mapInArrow(_with_pair_ids, "id long, left long, right long, a long"), "phrases")
        bitmaps.append(spark.sparkContext.broadcast(_bitmap(found)))
        before = rounds[-1]
        left = before.select(F.col("id").alias("left"), "lang", "phrase", "firsts", "n")
        right = before.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("word"), "lasts")
        rounds.append(stored(found.join(left, "left").join(right, "right").select(
            "id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a", F.array_append("firsts", F.col("a")).alias("firsts"),
            F.array_append("lasts", F.col("a")).alias("lasts"), "n", "left", "right"), "phrases"))
    for bitmap in bitmaps:
        bitmap.unpersist()
    return rounds


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT,
                 longest: int = LONGEST) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of all frequent phrases of two words or more.

    A phrase is cut in two where ``1000 * a * n / (l * r)``, rounded down, is least; ``l`` and
    ``r`` say how often its parts occur.  Phrases that only occur within one longer phrase are
    left out.  A missing text counts as empty, a missing language as ``und``.
    """
    rounds = frequent_phrases(docs, lang_col, text_col, least, longest)
    out = []
    for size, phrases in enumerate(rounds[1:], 2):
        if size < longest:
            longer = rounds[size].select(F.explode(F.array("left", "right")).alias("id"), "a")
            phrases = phrases.join(longer, ["id", "a"], "left_anti")
        cuts = [F.struct(F.expr(f"1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) div (cast(firsts[{k - 1}] "
                                f"as decimal(19,0)) * cast(lasts[{size - k - 1}] as decimal(19,0)))").alias("score"),
                         F.lit(k).alias("cut"), F.col("firsts")[k - 1].alias("l"), F.col("lasts")[size - k - 1].alias("r"))
                for k in range(1, size)]
        best = F.array_min(F.array(*cuts)).alias("best")
        out.append(phrases.select("lang", "phrase", "a", "n", best).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))
    all_phrases = out[0]
    for more in out[1:]:
        all_phrases = all_phrases.unionByName(more)
    return all_phrases


def best_per_lang(phrases: DataFrame, most: int = MOST_PER_LANG) -> DataFrame:
    """The ``most`` highest scores of each language with their rank; each language is first ranked in parts."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKING_SALTS))).orderBy(*order)
    top = phrases.withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= most)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return top.filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return best_per_lang(collocations(documents(spark, tables_dir)))
