"""Reproducible train/validation splits and cross-validation folds.

* :func:`hash_split` - deterministic: MD5 of the key text decides each row alone.
* :func:`random_split_exact` - seeded, with exactly ``round(train_frac * n)`` train rows.
* :func:`kfold_assignment` - seeded folds whose sizes differ by at most one.
* :func:`split_by_method` - dispatch by method name.

The seeded operators order rows by a seeded MD5 of their key (:func:`seeded_rank`),
so they repeat for the same seed and input whatever the partitioning.  The order is
computed without a single-partition window: rows are spread over hash buckets whose
counts give each bucket's offset, and only inside a bucket are rows numbered.
The key should identify rows uniquely; repeated keys keep a fixed relative order.
Splits ignore time, so scores measure interpolation rather than forecasting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions.hashing import hash_bucket, key_text, seeded_hash

HASH_SPACE = 2**60
ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 2**20


def bucket_count(n: int) -> int:
    """Hash buckets for ``n`` rows: about ``ROWS_PER_BUCKET`` rows per numbering window."""
    return int(min(MAX_BUCKETS, max(16, -(-n // ROWS_PER_BUCKET))))


def _check_fraction(train_frac: float) -> None:
    if isinstance(train_frac, bool) or not 0 < float(train_frac) < 1:
        raise ValueError(f"train_frac must be strictly between 0 and 1, got {train_frac!r}")


def _check_keys(df: DataFrame, key_cols: Sequence[str] | None) -> list[str]:
    if not key_cols:
        raise ValueError("key columns are required")
    missing = sorted(set(key_cols) - set(df.columns))
    if missing:
        raise KeyError(f"key columns not in the table: {missing}")
    return list(key_cols)


def hash_split(df: DataFrame, key_cols: Sequence[str], train_frac: float = 0.8,
               modulo: int = 100, sample_col: str = "sample",
               bucket_col: str | None = "bucket") -> DataFrame:
    """Add ``bucket`` (MD5 of the key text modulo ``modulo``) and ``sample``.

    The key text joins the values with ``_``; a date is written ``yyyy-MM-dd 00:00:00``.
    A row is ``train`` when its bucket is below ``floor(train_frac * modulo)``.
    A narrow projection: no shuffle, no UDF.
    """
    _check_fraction(train_frac)
    if isinstance(modulo, bool) or int(modulo) != modulo or modulo <= 1:
        raise ValueError(f"modulo must be an integer greater than 1, got {modulo!r}")
    keys = _check_keys(df, key_cols)
    threshold = int(train_frac * modulo)
    bucket = hash_bucket(key_text(df, keys), int(modulo))
    out = df.withColumn("_bucket", bucket).withColumn(
        sample_col, F.when(F.col("_bucket") < threshold, "train").otherwise("validation"))
    if bucket_col:
        return out.withColumnRenamed("_bucket", bucket_col)
    return out.drop("_bucket")


def _hashed(df: DataFrame, key_cols: Sequence[str], seed, buckets: int) -> DataFrame:
    keys = _check_keys(df, key_cols)
    h = seeded_hash(key_text(df, keys), seed)
    width = HASH_SPACE // buckets
    return df.withColumn("_h", h).withColumn(
        "_b", F.least((F.col("_h") / F.lit(width)).cast("int"), F.lit(buckets - 1)))


def _bucket_offsets(hashed: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per hash bucket and the rows in all earlier buckets (per group; at most
    ``buckets`` rows per group)."""
    counts = hashed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def seeded_rank(df: DataFrame, key_cols: Sequence[str], seed=42, rank_col: str = "rank",
                buckets: int | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based rank in the seeded shuffled order of the key (within each group).

    ``seed`` may be a column, e.g. a repeat number, to draw one order per group.
    By default the bucket count follows the row count (:func:`bucket_count`), so
    each numbering window holds about ``ROWS_PER_BUCKET`` rows at any scale; the
    bucket-count table is bounded by the bucket count, so it is broadcast when
    there are no groups and joined otherwise.
    """
    groups = list(group_cols)
    if buckets is None:
        buckets = bucket_count(df.count())
    hashed = _hashed(df, key_cols, seed, buckets)
    offsets = _bucket_offsets(hashed, groups).select(*groups, "_b", "_offset")
    if not groups:
        offsets = F.broadcast(offsets)
    order = Window.partitionBy(*groups, "_b").orderBy("_h", *key_cols)
    ranked = hashed.join(offsets, [*groups, "_b"]).withColumn(
        rank_col, F.col("_offset") + F.row_number().over(order) - F.lit(1))
    return ranked.drop("_h", "_b", "_offset")


def random_split_exact(df: DataFrame, key_cols: Sequence[str], train_frac: float = 0.8,
                       seed: int = 42, sample_col: str = "sample",
                       buckets: int | None = None) -> DataFrame:
    """Seeded split with exactly ``round(train_frac * n)`` train rows (halves to even).

    Only the one bucket that straddles the cut is numbered; every other bucket is
    wholly train or wholly validation, so the table is never sorted as a whole.
    """
    _check_fraction(train_frac)
    if buckets is None:
        buckets = bucket_count(df.count())
    hashed = _hashed(df, key_cols, seed, buckets)
    offsets = _bucket_offsets(hashed)
    n = offsets.agg(F.sum("_n")).first()[0] or 0
    k = round(float(train_frac) * n)
    tagged = hashed.join(F.broadcast(offsets), "_b").withColumn(
        "_side", F.when(F.col("_offset") + F.col("_n") <= k, F.lit("train"))
        .when(F.col("_offset") >= k, F.lit("validation")))
    settled = tagged.filter(F.col("_side").isNotNull())
    order = Window.partitionBy("_b").orderBy("_h", *key_cols)
    cut = (tagged.filter(F.col("_side").isNull())
           .withColumn("_pos", F.col("_offset") + F.row_number().over(order) - F.lit(1))
           .withColumn("_side", F.when(F.col("_pos") < k, "train").otherwise("validation"))
           .drop("_pos"))
    out = settled.unionByName(cut)
    return out.withColumnRenamed("_side", sample_col).drop("_h", "_b", "_n", "_offset")


def kfold_assignment(df: DataFrame, key_cols: Sequence[str], k: int = 5, seed: int = 42,
                     fold_col: str = "fold", buckets: int | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1: the seeded rank modulo k, so sizes differ by at most one."""
    if isinstance(k, bool) or int(k) != k or k < 2:
        raise ValueError(f"k must be an integer of at least 2, got {k!r}")
    ranked = seeded_rank(df, key_cols, seed, "_rank", buckets)
    return ranked.withColumn(fold_col, (F.col("_rank") % F.lit(int(k))).cast("int")).drop("_rank")


def split_by_method(df: DataFrame, method: str, train_frac: float = 0.8,
                    key_cols: Sequence[str] | None = None, seed: int = 42,
                    modulo: int = 100, sample_col: str = "sample") -> DataFrame:
    """Split by method name: ``"id_hash"`` (needs key columns) or ``"random"``."""
    if method == "id_hash":
        if not key_cols:
            raise ValueError("method 'id_hash' needs key columns")
        return hash_split(df, key_cols, train_frac, modulo, sample_col, bucket_col=None)
    if method == "random":
        keys = list(key_cols) if key_cols else list(df.columns)
        return random_split_exact(df, keys, train_frac, seed, sample_col)
    raise ValueError(f"unknown split method {method!r}; use 'random' or 'id_hash'")
