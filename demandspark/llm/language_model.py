"""Scoring texts with a Katz backoff model of word pairs.

A word's probability after another one is its Good-Turing discounted share of what
followed there in the training texts, if the pair occurs there at all.  Otherwise the
word's own discounted share counts, times a weight of the first word that makes all
probabilities after it add up to one.  Words that training lacks share what discounting
has left over.

Most pairs occur only once or twice, so a table of them is nearly as large as the texts.
Each pair of a text is therefore shuffled once, as a few compressed bytes, to the part that
holds all its occurrences.  There it is counted and scored at once.  What isn't known yet,
the discounts and the words' weights, stays open: a text's row says how many pairs of each
count it has, and each pair that training lacks leaves a row that meets its first word's
weight later.

Parts are chosen by a pair's second word, whose own count then is known there as well.
Frequent words, whose number has a bound, are sent to all tasks.  Pairs that end with one
are spread by their first word, or by both if that would fill a large share of a part.  A pair of two very frequent words may occur in nearly every text: its texts
are spread over several parts, each of which also gets its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.common import documents, stored
from demandspark.llm.words import SLICE_BYTES, hash_strings, mixed, split_words, text_slices
from demandspark.session import run_dir

#: Counts up to this one are discounted; higher ones are reliable as they are.
DISCOUNTED = 7
#: At most so many words, the most frequent ones, are sent to all tasks.
FREQUENT_WORDS = 1_000_000
#: Tokens that a part holds on average.
PART_TOKENS = 1_000_000
#: A pair may occur in so many parts, times the share of its rarer word.
SPREAD = 64

_HASHED = np.uint64(1 << 63)  # set in the hashes of all words, but not in the ranks of frequent ones
_START, _END = _HASHED + np.uint64(1), _HASHED + np.uint64(2)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_TEXT_SUMS = ("tokens", "known", "copies", "base", "score", *(f"pairs_{r}" for r in range(1, DISCOUNTED + 1)))
_CONTEXT_SUMS = (*(f"pairs_{r}" for r in range(1, DISCOUNTED + 2)), "above", "covered")
_OPEN_SUMS = ("found", "backed_off")


def discount_ratios(seen: dict[int, int]) -> np.ndarray:
    """What Good-Turing discounting leaves of each count up to ``DISCOUNTED``, as a share; ``seen`` has the counts' numbers.

    A count r becomes (r + 1) n(r + 1) / n(r) where that is less.  The last entry, 1, is for all higher counts.
    """
    ratios = np.ones(DISCOUNTED + 2)
    for r in range(1, DISCOUNTED + 1):
        if 0 < (r + 1) * seen.get(r + 1, 0) < r * seen.get(r, 0):
            ratios[r] = (r + 1) * seen[r + 1] / (r * seen[r])
    return ratios


class Vocabulary(NamedTuple):
    """The frequent words and what all tasks need to know about the training texts."""
    hashes: np.ndarray    # ascending
    ranks: np.ndarray     # for each hash, the word's place by frequency
    by_rank: np.ndarray   # the hashes by frequency
    taught: np.ndarray    # by rank, how often training has the word
    share: np.ndarray     # by rank, the word's share of all tokens
    total: int            # training tokens
    distinct: int         # distinct training tokens
    ratios: np.ndarray
    unknown: float        # probability of all words together that training lacks
    parts: int

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks of frequent words; other words keep their hash."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ranks[at], hashes)

    def of(self, values: np.ndarray, codes: np.ndarray, other: float) -> np.ndarray:
        """``values`` of frequent words, ``other`` for the rest."""
        frequent = codes < _HASHED
        return np.where(frequent, values[np.where(frequent, codes, 0).astype(np.int64)], other)


def _home(pair: np.ndarray, first: np.ndarray, second: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The part that each pair belongs to."""
    crowded = vocabulary.of(vocabulary.share, first, 0) * vocabulary.parts > 0.1
    return np.where(second >= _HASHED, mixed(second), np.where(crowded, pair, mixed(first))) % np.uint64(vocabulary.parts)


def _hashes(words: pa.Array) -> np.ndarray:
    return hash_strings(words) | _HASHED


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * _FACTOR + second)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = split_words(part.column("text"))
        taught = part.column("taught").to_numpy(zero_copy_only=False)
        n = np.bincount(words.codes, minlength=len(words.distinct))
        learned = np.bincount(words.codes, np.repeat(taught, np.diff(words.starts)), len(words.distinct)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(_hashes(words.distinct), _END).view(np.int64)), pa.array(np.append(n, len(taught))),
             pa.array(np.append(learned, taught.sum()))], ["word", "n", "taught"])


def _vocabulary(words: DataFrame) -> Vocabulary:
    everything, total, distinct, rows = words.agg(*(F.coalesce(c, F.lit(0)) for c in (
        F.sum("n"), F.sum("taught"), F.count_if(F.col("taught") > 0), F.count("*")))).first()
    least = 0
    if rows > FREQUENT_WORDS:  # the lowest power of two that few enough words reach
        lengths = {r["bits"]: r["words"] for r in words.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("words")).collect()}
        least = next(1 << b for b in range(64) if sum(n for bits, n in lengths.items() if bits > b) <= FREQUENT_WORDS)
    table = words.filter((F.col("n") >= least) | (F.col("word") == int(_END.view(np.int64)))).toArrow()
    hashes, n, taught = (table.column(c).to_numpy() for c in ("word", "n", "taught"))
    hashes = hashes.view(np.uint64)
    ends = hashes == _END  # as many texts start as end
    hashes, n, taught = np.append(hashes, _START), np.append(n, n[ends].sum()), np.append(taught, taught[ends].sum())
    by_rank, order = np.argsort(-n, kind="stable"), np.argsort(hashes)
    ranks = np.empty(len(n), np.uint32)
    ranks[by_rank] = np.arange(len(n), dtype=np.uint32)
    seen = {r["taught"]: r["words"] for r in words.filter(F.col("taught").between(1, DISCOUNTED + 1))
            .groupBy("taught").agg(F.count("*").alias("words")).collect()}
    ratios = discount_ratios(seen)
    left = 1 + sum(n * r * (1 - ratios[r]) for r, n in seen.items())
    return Vocabulary(hashes[order], ranks[order], hashes[by_rank], taught[by_rank],
                      (n[by_rank] / max(everything, 1)).astype(np.float32), total, distinct, ratios,
                      left / (total + 1), 1 + everything // PART_TOKENS)


def _pack(columns: list[np.ndarray]) -> bytes:
    """64-bit columns as compressed byte planes: the upper bytes of small numbers take no room."""
    planes = (np.ascontiguousarray(c).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8")[:, :, 0]


def _pairs_by_part(part: pa.RecordBatch, vocabulary: Vocabulary) -> Iterator[tuple[int, bytes]]:
    """The pairs of a slice's texts for each part that gets some.

    Columns are first word, second word, the text's id and version, how often the text has
    the pair, and how often training has it by this row.
    """
    words = split_words(part.column("text"))
    codes = vocabulary.codes(_hashes(words.distinct))[words.codes]
    start, end = vocabulary.codes(np.array([_START, _END]))
    second, first = np.insert(codes, words.starts[1:], end), np.insert(codes, words.starts[:-1], start)
    text = np.repeat(np.arange(part.num_rows), np.diff(words.starts) + 1)
    pair = _pair_keys(first, second)
    _, at, times = np.unique(mixed(pair + text.astype(np.uint64) * _FACTOR), return_index=True, return_counts=True)
    first, second, text, pair = first[at], second[at], text[at], pair[at]
    ids, versions = (part.column(c).to_numpy().view(np.uint64)[text] for c in ("id", "version"))
    learned = np.where(part.column("taught").to_numpy(zero_copy_only=False)[text], times, 0)

    home = _home(pair, first, second, vocabulary)
    rarer = np.minimum(vocabulary.of(vocabulary.share, first, 0), vocabulary.of(vocabulary.share, second, 0))
    spread = np.minimum(1 + rarer * SPREAD, vocabulary.parts).astype(np.uint64)
    wide = spread > 1
    to = (home + mixed(ids) % spread) % np.uint64(vocabulary.parts)
    columns = [first, second, ids, versions, times, np.where(wide, 0, learned)]
    if wide.any():  # the counts of widely spread pairs go to each of their parts
        _, one, group = np.unique(pair[wide], return_index=True, return_inverse=True)
        counts, one = np.bincount(group, learned[wide]), np.flatnonzero(wide)[one]
        copy = np.repeat(np.arange(len(one)), spread[one].astype(np.int64))
        turn = np.arange(len(copy)) - np.searchsorted(copy, copy)
        to = np.append(to, (home[one][copy] + turn.astype(np.uint64)) % np.uint64(vocabulary.parts))
        none = np.zeros(len(copy), np.uint64)
        more = [first[one][copy], second[one][copy], none, none, none, counts[copy]]
        columns = [np.append(c, m) for c, m in zip(columns, more)]
        text = np.append(text, np.full(len(copy), part.num_rows))
    order = np.lexsort((text, to))
    columns, to = [c[order] for c in columns], to[order]
    edges = np.flatnonzero(np.diff(to)) + 1
    for a, b in zip([0, *edges], [*edges, len(to)]):
        yield int(to[a]), _pack([c[a:b] for c in columns])


def _summed(kind: str, keys: dict[str, np.ndarray], group: np.ndarray, sums: list[np.ndarray]) -> pa.Table:
    """Rows of ``kind`` with the ``sums`` of each group; ``keys`` has a value for each group."""
    n = len(next(iter(keys.values())))
    values = np.stack([np.bincount(group, s, n) for s in sums], axis=1).astype(np.float64)
    columns = {name: pa.array(keys[name].view(np.int64) if name in keys else np.zeros(n, np.int64))
               for name in ("id", "version", "context")}
    lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(sums), dtype=np.int32), values.ravel(),
                                     type=pa.list_(pa.field("element", pa.float64())))
    return pa.table({"kind": pa.array([kind] * n, pa.string()), **columns, "sums": lists})


def _settled(number: int, blobs: list[bytes], vocabulary: Vocabulary) -> pa.Table:
    """Counts a part's pairs, and returns sums for its texts and first words and what is left open."""
    first, second, ids, versions, times, learned = np.concatenate([_unpack(b, 6) for b in blobs], axis=1)
    times = times.astype(np.float64)
    keys, at, pair = np.unique(_pair_keys(first, second), return_index=True, return_inverse=True)
    n = np.bincount(pair, learned, len(at))
    own, word = np.unique(second, return_inverse=True)
    n_word = vocabulary.of(vocabulary.taught, own, -1)
    n_word = np.where(n_word < 0, np.bincount(word, learned, len(own)), n_word)[word]
    kept = n_word * vocabulary.ratios[np.minimum(n_word, DISCOUNTED + 1).astype(np.int64)]
    p = np.where(n_word > 0, kept / (vocabulary.total + 1), vocabulary.unknown)

    # A pair that was sent to several parts adds to its first word's sums in only one of them.
    mine = at[(n > 0) & (_home(keys, first[at], second[at], vocabulary) == number)]
    count = n[pair[mine]]
    contexts, group = np.unique(first[mine], return_inverse=True)
    frequent = contexts < _HASHED
    contexts = np.where(frequent, vocabulary.by_rank[np.where(frequent, contexts, 0).astype(np.int64)], contexts)
    of_contexts = _summed("context", {"context": contexts}, group, [
        *(count == r for r in range(1, DISCOUNTED + 2)), np.where(count > DISCOUNTED, count, 0), p[mine]])

    n, seen = n[pair], vocabulary.of(vocabulary.taught, first, -1)
    found, end = n > 0, vocabulary.codes(np.array([_END]))[0]
    base = np.log10((n_word + 0.5) / (vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    score = np.where(found, np.log10(np.maximum(n, 1)) - np.where(seen >= 0, np.log10(np.maximum(seen, 0) + 1), 0), np.log10(p))
    used = times > 0
    row = _pair_keys(ids, versions)[used]  # a text's pairs stand together
    one = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])
    text = np.repeat(np.arange(len(one)), np.diff(one, append=len(row)))
    sums = [times, times * (n_word > 0), times * (second == end), times * base, times * score,
            *(times * (n == r) for r in range(1, DISCOUNTED + 1))]
    of_texts = _summed("text", {"id": ids[used][one], "version": versions[used][one]}, text, [s[used] for s in sums])

    left = np.flatnonzero(used & ((seen < 0) | (~found & (seen > 0))))
    before = first[left]
    frequent = before < _HASHED
    before = np.where(frequent, vocabulary.by_rank[np.where(frequent, before, 0).astype(np.int64)], before)
    still_open = _summed("open", {"id": ids[left], "version": versions[left], "context": before}, np.arange(len(left)),
                         [times[left] * found[left], times[left] * ~found[left]])
    return pa.concat_tables([of_contexts, of_texts, still_open])


def _sums(names: tuple[str, ...]) -> list[Column]:
    return [F.sum(F.get("sums", F.lit(k))).alias(name) for k, name in enumerate(names)]


def held_out(id_col: Column) -> Column:
    """A fifth of all documents, which the model never learns from."""
    return F.crc32(id_col.cast("string")) % 5 == 1


def text_scores(docs: DataFrame, taught: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every row with an id, repeated ones too.

    The model learns from the rows where ``taught`` is true.  Both scores are logarithms
    to base 10 of a text's probability: ``score`` by the backoff model, ``base_score`` by
    smoothed counts of single words.  Every text ends with one token that marks its end;
    missing and empty texts consist of it.  ``n_known`` counts the tokens that training
    has.  Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.crc32(text).alias("version"), text.alias("text"),
                        F.coalesce(taught, F.lit(False)).alias("taught")).filter("id IS NOT NULL")
    words = stored(texts.select("text", "taught").mapInArrow(_word_counts, "word long, n long, taught long")
                   .groupBy("word").agg(F.sum("n").alias("n"), F.sum("taught").alias("taught")), "word-counts")
    vocabulary = _vocabulary(words)
    shared: Broadcast[Vocabulary] = spark.sparkContext.broadcast(vocabulary)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=2 * SLICE_BYTES):
            numbers, blobs = zip(*_pairs_by_part(part, shared.value))
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(blobs, pa.binary())], ["part", "pairs"])

    def settle(part: pa.Table) -> pa.Table:
        return _settled(part.column("part")[0].as_py(), part.column("pairs").to_pylist(), shared.value)

    path = run_dir(spark, "word-pairs")
    columns = "id long, version long, context long, sums array<double>"
    (texts.mapInArrow(spread, "part long, pairs binary").groupBy("part").applyInArrow(settle, f"kind string, {columns}")
     .write.partitionBy("kind").parquet(path, compression="zstd"))
    settled = spark.read.schema(f"{columns}, kind string").parquet(path)

    contexts = stored(settled.filter("kind = 'context'").groupBy("context").agg(*_sums(_CONTEXT_SUMS)), "first-words")
    seen = contexts.agg(*(F.coalesce(F.sum(f"pairs_{r}"), F.lit(0.0)) for r in range(1, DISCOUNTED + 2))).first()
    ratios = discount_ratios({r: int(n) for r, n in enumerate(seen, 1)}).tolist()
    followed = sum((F.col(f"pairs_{r}") * r for r in range(1, DISCOUNTED + 1)), F.col("above"))
    taken = sum((F.col(f"pairs_{r}") * (r * ratios[r]) for r in range(1, DISCOUNTED + 1)), F.col("above"))
    weights = stored(contexts.select("context", F.log10(followed + 1).alias("log_seen"), F.log10(
        (1 - taken / (followed + 1)) / (1 - F.col("covered"))).alias("log_weight")), "backoff-weights")

    row = ["id", "version"]
    backed_off = F.get("sums", F.lit(1)) * F.col("log_weight") - F.get("sums", F.lit(0)) * F.col("log_seen")
    later = (settled.filter("kind = 'open'").join(weights, "context").groupBy(*row).agg(F.sum(backed_off).alias("score"))
             .select(*row, F.transform(F.sequence(F.lit(1), F.lit(len(_TEXT_SUMS))), lambda k: F.when(
                 k == _TEXT_SUMS.index("score") + 1, F.col("score")).otherwise(0.0)).alias("sums")))
    discounted = sum((F.col(f"pairs_{r}") * float(np.log10(ratios[r])) for r in range(1, DISCOUNTED + 1)), F.col("score"))
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))  # equal rows were added up
    # A text has a row in nearly every part.  Tasks that read many parts add most of them up before the shuffle.
    of_texts = settled.filter("kind = 'text'").select(*row, "sums").coalesce(2 * spark.sparkContext.defaultParallelism)
    return (of_texts.union(later).groupBy(*row).agg(*_sums(_TEXT_SUMS))
            .select("id", *((F.col(c) / F.col("copies")).cast("long").alias(f"n_{c}") for c in ("tokens", "known")),
                    F.lit(vocabulary.total).cast("long").alias("train_tokens"), (F.col("base") / F.col("copies")).alias("base_score"),
                    (discounted / F.col("copies")).alias("score"), each.alias("copy")).drop("copy"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its probability by a model of the other four fifths of all documents."""
    scores = text_scores(documents(spark, tables_dir), ~held_out(F.col("doc_id")))
    return scores.withColumnRenamed("id", "doc_id").withColumn("held_out", held_out(F.col("doc_id")))
