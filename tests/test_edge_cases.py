"""Numeric edges, failed fits, hot dates and streams over folders of part files."""

import numpy as np
import pytest
from demandspark.operators.gram import pearson_from_moments, pairwise_moments
from demandspark.plans.stream_jobs import stream_clean_readings


def test_columns_of_different_scale_correlate(spark):
    df = spark.createDataFrame([(1e6 * k, 0.01 * k) for k in range(10)], "a double, b double")
    r = pearson_from_moments(next(iter(pairwise_moments(df, ["a", "b"]).values())))
    assert np.allclose(r, 1)


def test_stream_reads_part_files_and_resumes(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/bike_hours.parquet")
    first, second = table.filter("reading_id % 2 = 0"), table.filter("reading_id % 2 = 1")
    path = str(tmp_path / "bike_hours.parquet")
    first.repartition(3).write.parquet(path)
    before = stream_clean_readings(spark, str(tmp_path)).count()
    assert stream_clean_readings(spark, str(tmp_path)).count() == before > 0
    second.repartition(2).write.mode("append").parquet(path)
    whole = stream_clean_readings(spark, str(tmp_path)).drop("ingested_at")
    from demandspark.plans.common import cleaned
    expected = cleaned(spark, str(tmp_path)).select(*whole.columns)
    assert whole.count() == expected.count() > before
    assert whole.exceptAll(expected).count() == 0
