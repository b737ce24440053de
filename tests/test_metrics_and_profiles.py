import math

import pytest

from demandspark.operators import profiling as P
from demandspark.operators.features import MedianImputer, ModeImputer, OneHotDropFirst, StandardScaler


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame([(0.0, 1.0), (1.0, 1.0), (4.0, 4.0), (9.0, 4.0)], "y double, mu double")


def test_quartiles_median_and_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    s = P.numeric_summary(df, ["x"]).first()
    assert (s["q25"], s["q50"], s["q75"]) == (1.75, 2.5, 4.75)
    assert MedianImputer(["x"]).statistics(df).first()["median"] == 2.5
    assert math.isclose(StandardScaler(["x"]).statistics(df).first()["scale"], 3.535534, rel_tol=1e-6)


def test_mode_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "v string")
    assert ModeImputer(["v"]).statistics(df).first()["mode"] == "a"
    model = OneHotDropFirst(["v"]).fit(df)
    assert model.output_columns == ["v_b", "v_c"]
    unseen = model.transform(spark.createDataFrame([("z",)], "v string")).first()
    assert (unseen["v_b"], unseen["v_c"]) == (0.0, 0.0)


def test_histogram_last_bin_and_constant(spark):
    df = spark.createDataFrame([(0.0, 3.0), (10.0, 3.0)], "x double, c double")
    h = {(r["column"], r["bin"]): r["count"] for r in P.histograms(df, {"x": 5, "c": 5}).collect()}
    assert h[("x", 5)] == 1 and h[("x", 1)] == 1 and sum(v for (c, _), v in h.items() if c == "x") == 2
    assert sum(v for (c, _), v in h.items() if c == "c") == 2


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 5.9)], "a double, k double, b double")
    out = {(r["a"], r["b"]): r["corr"] for r in P.correlation_pairs(df, ["a", "k", "b"]).collect()}
    assert out[("a", "k")] is None and out[("k", "k")] is None and out[("a", "a")] == 1.0
    assert out[("a", "b")] == out[("b", "a")] and out[("a", "b")] > 0.99


def test_category_frequencies_order(spark):
    df = spark.createDataFrame([("Winter",), ("Winter",), ("Summer",), ("Other",)], "s string")
    out = [(r["level"], r["rows"]) for r in P.category_frequencies(df, ["s"], {"s": ["Winter", "Spring", "Summer"]})
           .orderBy("position").collect()]
    assert out == [("Winter", 2), ("Spring", 0), ("Summer", 1)]
    with pytest.raises(KeyError):
        P.category_frequencies(df, ["nope"])
    with pytest.raises(ValueError):
        P.category_frequencies(df, [])


def test_histogram_bins_each_value_only_by_its_own_column(spark):
    got = P.histograms(spark.createDataFrame([(0.0, 5), (1.0, None), (2.0, 7)], "a double, b int"), {"a": 2, "b": 2})
    assert {(r["column"], r["bin"]): r["count"] for r in got.collect()} == {("a", 1): 1, ("a", 2): 2, ("b", 1): 1, ("b", 2): 1}
    assert " = a)" not in got._jdf.queryExecution().optimizedPlan().toString()
