import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandspark.functions.hashing import hash_bucket
from demandspark.operators.splits import hash_split, kfold_assignment, random_split_exact, split_by_method


@pytest.mark.parametrize("text,bucket", [("2017-12-01 00:00:00_0", 79), ("2017-12-01 00:00:00_1", 91),
                                         ("2017-12-01 00:00:00_2", 37), ("2018-11-30 00:00:00_23", 41)])
def test_md5_bucket_known_answers(spark, text, bucket):
    assert spark.range(1).select(hash_bucket(F.lit(text), 100)).first()[0] == bucket


def test_hash_split_year_of_hours(spark):
    start = dt.date(2017, 12, 1)
    rows = [(start + dt.timedelta(days=d), h) for d in range(365) for h in range(24)]
    df = spark.createDataFrame(rows, "date date, hour int")
    out = hash_split(df, ["date", "hour"])
    assert out.filter("sample = 'train'").count() == 7110
    assert out.filter("date = DATE'2017-12-01' AND hour = 0").first()["bucket"] == 79


def test_hash_split_threshold_and_errors(spark):
    df = spark.createDataFrame([(i,) for i in range(200)], "k int")
    out = hash_split(df, ["k"], train_frac=0.29)
    assert out.filter("sample = 'train'").agg(F.max("bucket")).first()[0] < 28
    assert out.filter("sample = 'validation'").agg(F.min("bucket")).first()[0] >= 28
    with pytest.raises(ValueError):
        hash_split(df, ["k"], train_frac=1.0)
    with pytest.raises(ValueError):
        hash_split(df, ["k"], modulo=1)
    with pytest.raises(KeyError):
        hash_split(df, ["missing"])


@pytest.mark.parametrize("n,frac,expected", [(5, 0.5, 2), (7, 0.5, 4), (7, 0.8, 6), (8760, 0.8, 7008)])
def test_random_split_exact_sizes(spark, n, frac, expected):
    df = spark.createDataFrame([(i,) for i in range(n)], "k int")
    out = random_split_exact(df, ["k"], frac, seed=42)
    assert out.filter("sample = 'train'").count() == expected
    assert out.count() == n


def test_seeded_operators_ignore_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(3000)], "k int")
    a = {r["k"]: r["sample"] for r in random_split_exact(df, ["k"], 0.8, 7).collect()}
    b = {r["k"]: r["sample"] for r in random_split_exact(df.repartition(13), ["k"], 0.8, 7).collect()}
    assert a == b
    fa = {r["k"]: r["fold"] for r in kfold_assignment(df, ["k"], 5, 3).collect()}
    fb = {r["k"]: r["fold"] for r in kfold_assignment(df.repartition(5), ["k"], 5, 3).collect()}
    assert fa == fb


def test_kfold_sizes_and_shuffle(spark):
    df = spark.createDataFrame([(i,) for i in range(1003)], "k int")
    folds = {r["k"]: r["fold"] for r in kfold_assignment(df, ["k"], 5, 42).collect()}
    sizes = [list(folds.values()).count(f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003
    assert [folds[i] for i in range(10)] != [i % 5 for i in range(10)]


def test_split_by_method(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "k int")
    assert split_by_method(df, "id_hash", key_cols=["k"]).count() == 100
    assert split_by_method(df, "random", key_cols=["k"]).filter("sample = 'train'").count() == 80
    with pytest.raises(ValueError):
        split_by_method(df, "id_hash")
    with pytest.raises(ValueError):
        split_by_method(df, "other", key_cols=["k"])
