"""Splitting, projection and feature-encoding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.functions.text import strip_space
from demandspark.operators.features import CyclicalEncoder, DesignMatrix, MedianImputer, ModeImputer
from demandspark.operators.features import OneHotDropFirst, StandardScaler
from demandspark.operators.splits import hash_split as hash_split_op
from demandspark.operators.splits import kfold_assignment as kfold_op
from demandspark.operators.splits import random_split_exact as random_split_op
from demandspark.operators.splits import split_by_method as split_by_method_op
from demandspark.plans.common import (MODULO, TRAIN_FRAC, cleaned, functioning, raw_readings, stored_split,
                                      train_rows)
from demandspark.schema import CATEGORICAL, CLEAN_COLUMNS, CYCLICAL_PERIODS, DROP_COLUMNS, KEY, NUMERIC_FEATURES, TARGET
from demandspark.session import run_dir
from demandspark.sources.results import write_table

SEED = 42


def hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 bucket and train/validation sample of each functioning cleaned row."""
    v = functioning(cleaned(spark, tables_dir))
    return hash_split_op(v, KEY, TRAIN_FRAC, MODULO).select(*KEY, "bucket", "sample")


def _stored_keys(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The key columns of ``df`` written once and read back: the seeded rank makes
    several passes (bucket counts, row count, numbering) over a small stored table
    instead of repeating the cleaning shuffle each time."""
    path = f"{run_dir(spark, name)}/keys"
    write_table(df.select(*KEY), path)
    return spark.read.parquet(path)


def random_split_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded split of the functioning rows with exactly round(0.8 n) train rows."""
    keys = _stored_keys(spark, functioning(cleaned(spark, tables_dir)), "random-split")
    return random_split_op(keys, KEY, TRAIN_FRAC, SEED).select(*KEY, "sample")


def split_by_method(spark: SparkSession, tables_dir: str, method: str = "id_hash") -> DataFrame:
    """Split by method name (``id_hash`` on the key here)."""
    v = functioning(cleaned(spark, tables_dir))
    return split_by_method_op(v, method, TRAIN_FRAC, KEY, SEED, MODULO).select(*KEY, "sample")


def kfold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded folds of near-equal size over the training rows."""
    stored = stored_split(spark, tables_dir)
    keys = stored.filter(F.col("sample") == "train").select(*KEY)
    return kfold_op(keys, KEY, 5, SEED).select(*KEY, "fold")


def functioning_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of functioning days, with key and target."""
    return functioning(cleaned(spark, tables_dir)).select(*KEY, TARGET)


def split_and_persist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep functioning rows, add the MD5 sample, store the table by sample, and read it back."""
    return stored_split(spark, tables_dir).select(*CLEAN_COLUMNS, "sample")


def select_sample(spark: SparkSession, tables_dir: str, sample: str = "train") -> DataFrame:
    """The train (or validation) rows of the stored split table; the filter prunes partitions."""
    if sample not in ("train", "validation"):
        raise ValueError(f"sample must be 'train' or 'validation', got {sample!r}")
    stored = split_and_persist(spark, tables_dir)
    return stored.filter(F.col("sample") == sample).select(*KEY, TARGET, "sample")


def project_features(df: DataFrame, target: str = TARGET, drop=DROP_COLUMNS,
                     key=("station_id", "date"), key_names=("station_id", "key_date")) -> DataFrame:
    """Model inputs and label: drop the target and ``drop`` columns (absent names are
    ignored), keep the key alongside.  A missing target raises ``KeyError``."""
    if target not in df.columns:
        raise KeyError(f"target column {target!r} not in the table")
    skip = set(drop) | {target} | set(key) | {"city_code", "reading_id", "ingested_at"}
    features = [c for c in df.columns if c not in skip]
    return df.select(*[F.col(k).alias(n) for k, n in zip(key, key_names)], *features,
                     F.col(target).alias("label"))


def feature_target_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, model inputs and label of the stored split table."""
    stored = split_and_persist(spark, tables_dir)
    return project_features(stored).select(
        "station_id", "key_date", "hour", "month", "day_of_week", *NUMERIC_FEATURES,
        "rain_binary", "snow_binary", "holiday", "label")


def cyclical_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sin/cos of hour (24), month (12) and weekday (7), key kept."""
    v = cleaned(spark, tables_dir)
    enc = CyclicalEncoder(list(CYCLICAL_PERIODS), CYCLICAL_PERIODS).fit(v)
    return enc.transform(v).select(*KEY, *[f"{c}_{s}" for c in CYCLICAL_PERIODS for s in ("sin", "cos")])


def median_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medians of the numeric weather features over distinct raw readings."""
    raw = raw_readings(spark, tables_dir).dropDuplicates(["reading_id"]).select(*NUMERIC_FEATURES)
    path = write_table(raw, f"{run_dir(spark, 'distinct-readings')}/readings")     # the search for medians takes several passes
    return MedianImputer(list(NUMERIC_FEATURES)).statistics(spark.read.parquet(path))


def mode_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent stripped level of each categorical column over distinct raw readings."""
    raw = raw_readings(spark, tables_dir).dropDuplicates(["reading_id"])
    stripped = raw.withColumns({c: strip_space(c) for c in CATEGORICAL})
    return ModeImputer(list(CATEGORICAL)).statistics(stripped)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and scale of the GLM's numeric and sin/cos features on training rows."""
    tr = train_rows(spark, tables_dir)
    enc = CyclicalEncoder(list(CYCLICAL_PERIODS), CYCLICAL_PERIODS).fit(tr).transform(tr)
    cols = list(NUMERIC_FEATURES) + [f"{c}_{s}" for c in CYCLICAL_PERIODS for s in ("sin", "cos")]
    return StandardScaler(cols).statistics(enc)


def one_hot_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted levels of holiday, seasons, rain and snow flags on training rows, first dropped."""
    return OneHotDropFirst(["holiday", "seasons", "rain_binary", "snow_binary"]).statistics(
        train_rows(spark, tables_dir))


def _design(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    rows = stored_split(spark, tables_dir)
    model = DesignMatrix(kind).fit(rows.filter(F.col("sample") == "train"))
    out = model.transform(rows.withColumn("label", F.col(TARGET)))
    return out.select(*KEY, "sample", "label", *model.feature_columns)


def glm_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised 15-column GLM design of train and validation rows (train statistics)."""
    return _design(spark, tables_dir, "glm")


def tree_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled 15-column design of the boosted trees for train and validation rows."""
    return _design(spark, tables_dir, "tree")
