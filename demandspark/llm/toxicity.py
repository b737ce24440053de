"""Toxicity by class-conditional Kneser-Ney models.

Two character n-gram models, one of toxic and one of ordinary documents, say how much
likelier each word is in toxic text.  The highest order has counts of its own for each
class; all lower orders are shared, so that rare expressions, for which a class has no
counts, are judged alike by both and don't tip the comparison.  A document's score comes
from a logistic curve over its length-normalised log-likelihood ratio and that of its
most telling words, fitted on labelled documents which the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.common import documents, identified, stored, without
from demandspark.llm.words import mixed, split_words, text_slices
from demandspark.sources.tables import read_table

ORDER = 6
DISCOUNT = 0.75
#: Labelled documents of each class that a model is fitted on at most.
SAMPLE_PER_CLASS = 4000
THRESHOLD = 0.7


class ClassModels(NamedTuple):
    """Log-likelihood ratios: of known n-grams, and of unknown characters after known contexts."""
    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray


def _characters(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words with padding before and an end mark after each; places of the real ones and their word."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    text = ("\0" * (order - 1)).join(["", *(w + "\1" for w in words.to_pylist())])
    owner = np.repeat(np.arange(len(words)), lengths)
    places = np.arange(len(owner)) + (owner + 1) * (order - 1)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), places, owner


def _gram(codes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` characters that end at the given places."""
    key = np.full(len(ends), size, np.uint64)
    for back in range(size - 1, -1, -1):
        key = key * np.uint64(0x9E3779B97F4A7C15) + codes[ends - back]
    return mixed(key)


def fit_class_models(words: pa.Array, toxic: np.ndarray, ordinary: np.ndarray, order: int = ORDER,
                     discount: float = DISCOUNT) -> ClassModels:
    """Kneser-Ney models of both classes from each word's count in them."""
    codes, places, owner = _characters(words, order)
    _, first, back = np.unique(_gram(codes, places, order), return_index=True, return_inverse=True)
    ends = {order: places[first]}
    counts = [np.bincount(back, weights=c[owner]) for c in (toxic, ordinary)]
    continuations, shorter = {}, {}
    for size in range(order - 1, 0, -1):
        _, first, shorter[size + 1], continuations[size] = np.unique(
            _gram(codes, ends[size + 1], size), return_index=True, return_inverse=True, return_counts=True)
        ends[size] = ends[size + 1][first]

    def smoothed(count: np.ndarray, context: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each n-gram's last character, and each context's weight of the lower order."""
        total = np.bincount(context, weights=count)
        spared = discount * np.bincount(context, weights=count > 0)
        weight = np.where(total > 0, spared / np.maximum(total, 1e-9), 1.0)
        seen = np.maximum(count - discount, 0) / np.maximum(total, 1e-9)[context]
        return seen + weight[context] * lower, weight

    shared = continuations[1] / continuations[1].sum()
    for size in range(2, order):
        context = np.unique(_gram(codes, ends[size] - 1, size - 1), return_inverse=True)[1]
        shared = smoothed(continuations[size], context, shared[shorter[size]])[0]
    contexts, context = np.unique(_gram(codes, ends[order] - 1, order - 1), return_inverse=True)
    (p, left_p), (q, left_q) = (smoothed(c, context, shared[shorter[order]]) for c in counts)
    grams = _gram(codes, ends[order], order)
    by = np.argsort(grams)
    return ClassModels(grams[by], np.log(p / q)[by].astype(np.float32), contexts,
                       np.log(left_p / left_q).astype(np.float32))


def word_ratios(models: ClassModels, words: pa.Array, order: int = ORDER) -> np.ndarray:
    """How much likelier each word is in toxic than in ordinary text, as a logarithm."""
    codes, places, owner = _characters(words, order)

    def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return values[at], keys[at] == wanted

    ratio, known = look_up(models.grams, models.gram_ratio, _gram(codes, places, order))
    rest = np.flatnonzero(~known)
    other, found = look_up(models.contexts, models.context_ratio, _gram(codes, places[rest] - 1, order - 1))
    ratio[rest] = np.where(found, other, 0)
    return np.bincount(owner, weights=ratio, minlength=len(words))


def _features(models: ClassModels, texts: pa.Array) -> np.ndarray:
    """Per text: a constant, the mean ratio of its words, the highest one and the share of telling words (log)."""
    words = split_words(texts)
    sizes = np.diff(words.starts)
    features = np.zeros((len(sizes), 4))
    features[:, 0] = 1
    if len(words.codes):
        ratios = word_ratios(models, words.distinct)[words.codes]
        full = sizes > 0
        starts = words.starts[:-1][full]
        features[full, 1] = np.add.reduceat(ratios, starts) / sizes[full]
        features[full, 2] = np.maximum.reduceat(ratios, starts)
        features[full, 3] = np.log1p(np.add.reduceat(np.maximum(ratios - 3, 0), starts))
    return features


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the constant is not penalised."""
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.diag([0.0, *[1.0] * (x.shape[1] - 1)])
    penalty[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def held_out(id_col: Column) -> Column:
    """A third of all documents, whose labels are never learned from."""
    return F.crc32(id_col.cast("string")) % 3 == 1


def _labelled_sample(texts: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``(id, text, toxic, fold)`` of at most ``per_class`` labelled documents of each class, in a fixed random order."""
    usable = (labels.select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .filter(F.col("toxic").isin(0, 1) & F.col("id").isNotNull() & ~held_out(F.col("id"))))
    order = F.xxhash64("id")
    picked = usable.filter("toxic = 1").orderBy(order).limit(per_class).union(
        usable.filter("toxic = 0").orderBy(order).limit(per_class))
    return stored(texts.join(F.broadcast(picked), "id").withColumn("fold", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3))),
                  "labelled")


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = split_words(part.column("text"))
        toxic = np.repeat(part.column("toxic").to_numpy(), np.diff(words.starts))
        n = len(words.distinct)
        yield pa.RecordBatch.from_arrays(
            [words.distinct, *(pa.array(np.bincount(words.codes[toxic == k], minlength=n).astype(np.int64)) for k in (1, 0))],
            ["word", "toxic", "ordinary"])


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``(id, score)`` for every row with an id; scores run from 0 to 1, higher for likelier toxic texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or missing).  Without labels of both
    classes there is nothing to compare and every score is 0.  Missing and empty texts
    get the score of a text without any telling word.
    """
    spark = docs.sparkSession
    texts = identified(docs, id_col, text_col)
    sample = _labelled_sample(texts, labels, per_class)
    counts = (sample.filter("fold > 0").select("text", "toxic")
              .mapInArrow(_class_counts, "word string, toxic long, ordinary long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow())
    toxic, ordinary = (counts.column(k).to_numpy().astype(np.float64) for k in ("toxic", "ordinary"))
    if not toxic.sum() or not ordinary.sum():
        return texts.select("id", F.lit(0.0).alias("score"))
    models = spark.sparkContext.broadcast(
        fit_class_models(counts.column("word").combine_chunks(), toxic, ordinary))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            x = _features(models.value, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), *x.T], ["toxic", "a", "b", "c", "d"])

    seen = (sample.filter("fold = 0").select("text", "toxic")
            .mapInArrow(features, "toxic int, a double, b double, c double, d double").toPandas())
    weights = _logistic(seen[["a", "b", "c", "d"]].to_numpy(), seen["toxic"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            margin = np.clip(_features(models.value, part.column("text")) @ weights, -500, 500)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-margin)))], ["id", "score"])

    return texts.mapInArrow(score, "id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its toxicity score and whether it reaches the threshold."""
    scores = toxicity_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below the threshold."""
    scores = toxicity_scores(docs, read_table(spark, tables_dir, "labels"))
    return without(docs, "doc_id", scores.filter(F.col("score") >= THRESHOLD).select("id"))
