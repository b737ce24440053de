"""Boosted trees: both ways of growing agree, folds are left out, and shared tables and parameters."""

import pickle
import shutil
import time

import numpy as np
import pytest
from demandspark.sources.shared import load_parameters, save_parameters, shared_table, unsorted_partitions


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (3000, 3)).astype(float)
    y = rng.poisson(np.exp(x[:, 0] / 6 + (x[:, 1] > 5))).astype(float)
    return spark.createDataFrame([(*map(float, r), float(v), k % 3) for k, (r, v) in enumerate(zip(x, y))],
                                 "a double, b double, c double, label double, fold int").repartition(3)


def test_shared_table_is_built_once_per_source(spark, tmp_path):
    source, built = str(tmp_path / "source.parquet"), []
    spark.range(5).write.parquet(source)

    def build():
        built.append(1)
        return spark.read.parquet(source).selectExpr("id % 2 as part", "id")

    for _ in range(2):
        table = shared_table(spark, "halves", source, build, partition_by=["part"])
        assert table.columns == ["part", "id"] and table.count() == 5
    assert len(built) == 1
    spark.range(7).write.mode("overwrite").parquet(source)
    assert shared_table(spark, "halves", source, build).count() == 7 and len(built) == 2


def test_partitioned_tables_are_written_without_sorting(spark, tmp_path):
    """A sort by partition folder would hold all rows of a task; without it the rows keep their order."""
    source, name = str(tmp_path / "source.parquet"), "spark.sql.maxConcurrentOutputFileWriters"
    spark.range(20).write.parquet(source)
    before = spark.conf.get(name)

    def build():
        return spark.range(0, 20, 1, 1).selectExpr("id % 2 as part", "id")

    with unsorted_partitions(spark):
        assert int(spark.conf.get(name)) > 1
    table = shared_table(spark, "unsorted", source, build, partition_by=["part"])
    assert spark.conf.get(name) == before
    assert sorted(map(tuple, table.collect())) == sorted((k % 2, k) for k in range(20))


def test_latest_parameters_count(spark, tmp_path):
    source = str(tmp_path)
    assert load_parameters(spark, source, "glm") is None
    save_parameters(spark, source, "glm", {"alpha": 0.1})
    save_parameters(spark, source, "boosting", {"num_leaves": 7})
    save_parameters(spark, source + "/", "glm", {"alpha": 0.2})
    assert load_parameters(spark, source, "glm") == {"alpha": 0.2}
    assert load_parameters(spark, source, "boosting") == {"num_leaves": 7}


def test_training_saves_what_evaluation_reads(spark, small_dir, tmp_path, monkeypatch):
    from demandspark.plans import workflows

    shutil.copytree(small_dir, tmp_path / "tables", ignore=lambda _, names: [n for n in names if n != "bike_hours.parquet"])
    tables = str(tmp_path / "tables")
    monkeypatch.setattr(workflows, "BOOSTING_SPACE", {"learning_rate": (0.1, 0.3), "n_estimators": (5, 10),
                                                      "num_leaves": (4, 7), "min_child_weight": (1e-3,)})
    summary = {r["model"]: r for r in workflows.train_and_tune_models(spark, tables, n_iter=4).collect()}
    assert set(summary) == {"glm", "boosting"} and all(r["holdout_deviance"] > 0 for r in summary.values())
    assert load_parameters(spark, tables, "boosting").keys() == workflows.BOOSTING_SPACE.keys()

    def deviance():
        found = workflows.evaluate_models(spark, tables).filter("result = 'metrics' and key = 'tweedie_deviance'").collect()
        return {r["model"]: r["value"] for r in found}

    before = deviance()
    assert np.isclose(before["boosting"], summary["boosting"]["holdout_deviance"])
    save_parameters(spark, tables, "boosting", {"n_estimators": 1, "learning_rate": 0.1, "num_leaves": 2})
    after = deviance()
    assert after["glm"] == before["glm"] and after["boosting"] > before["boosting"]
