"""Exact quantiles, bootstrap intervals and the CSV folder scan on small made-up data."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from demandspark.operators import quantiles
from demandspark.operators.bootstrap import group_mean_ci
from demandspark.operators.quantiles import exact_quantiles
from demandspark.schema import RAW_HEADERS
from demandspark.sources.csv_folder import numbered_lines, read_csv_folder


@pytest.mark.parametrize("bins", [2, 1024])
def test_quantiles_equal_sorting(spark, monkeypatch, bins):
    monkeypatch.setattr(quantiles, "BINS", bins)
    rng = np.random.default_rng(2)
    columns = {"wide": rng.normal(size=501) * 10.0 ** rng.integers(-9, 9, 501), "few": rng.integers(0, 3, 501).astype(float),
               "one": np.full(501, 7.5), "extreme": np.array([-1.7e308, 1.7e308, 5e-324] * 167)}
    rows = [tuple(map(float, r)) for r in zip(*columns.values())]
    rows += [(None, math.nan, None, math.inf)] * 5
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).withColumn("none", F.lit(None).cast("int")).repartition(4)
    p = [0, 0.25, 0.5, 0.9, 1]
    got = exact_quantiles(df, df.columns, p)
    assert got.keys() == columns.keys()
    for c, x in columns.items():
        x = np.sort(x)
        at = (len(x) - 1) * np.array(p)
        low, high = x[np.floor(at).astype(int)], x[np.ceil(at).astype(int)]
        want = np.where(low == high, low, (np.ceil(at) - at) * low + (at - np.floor(at)) * high)
        want = np.where(at == np.floor(at), low, want)
        assert np.allclose(got[c], want, rtol=1e-12, atol=0)


def test_bootstrap_interval_is_near_the_normal_one(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(v)) for g, n in (("a", 4000), ("b", 900)) for v in rng.poisson(20, n)] + [("single", 3.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in group_mean_ci(df, "g", "v").collect()}
    assert got["single"]["ci_low"] == got["single"]["ci_high"] == got["single"]["mean"] == 3.0
    for g in "ab":
        v = np.array([x for k, x in rows if k == g and x is not None])
        error, r = v.std(ddof=1) / math.sqrt(len(v)), got[g]
        assert r["rows"] == len(v) and math.isclose(r["mean"], v.mean())
        assert abs(r["ci_low"] - v.mean() + 1.96 * error) < 0.25 * error and abs(r["ci_high"] - v.mean() - 1.96 * error) < 0.25 * error
    again = {r["g"]: r for r in group_mean_ci(df.repartition(7), "g", "v").collect()}
    assert all(math.isclose(again[g]["ci_low"], got[g]["ci_low"]) for g in got)


def test_csv_folder_keeps_damaged_lines(spark, tmp_path):
    names = list(RAW_HEADERS)
    good = ["01/02/2024", "12", "3", "-1.5", "40", " 2.5 ", "2000", "", "0", "0.0", "0", "Winter ", "Holiday", "Yes"]
    assert len(good) == len(names)
    bad_number, short = [*good[:1], "12.5", *good[2:]], good[:-1]

    def text(rows, end):
        return end.join(",".join(r) for r in rows).encode("ISO-8859-1")

    (tmp_path / "7.csv").write_bytes(text([[f" {n} " for n in names], good, [], bad_number, short, good], "\r\n"))
    order = [13, *range(13)]
    (tmp_path / "8.csv").write_bytes(text([[names[k] for k in order] + ["Operator Note"], [good[k] for k in order] + ["né"]], "\n"))
    (tmp_path / "9.csv").write_bytes(text([names[:-1], good[:-1]], "\n") + b"\n")
    got = {(r["file"], r["line"]): r for r in read_csv_folder(spark, str(tmp_path)).collect()}
    assert set(got) == {("7.csv", 2), ("7.csv", 4), ("7.csv", 5), ("7.csv", 6), ("8.csv", 2), ("9.csv", 2)}
    first = got["7.csv", 2]
    assert (first["rented_bike_count"], first["wind_speed"], first["dew_point_temp"], first["seasons"], first["damaged_line"]) == (
        12, 2.5, None, "Winter ", None)
    assert got["8.csv", 2][2:] == first[2:] and got["9.csv", 2]["functioning_day"] is None
    assert got["7.csv", 4]["damaged_line"] == ",".join(bad_number) and got["7.csv", 4]["date"] is None
    assert got["7.csv", 5]["damaged_line"] == ",".join(short)
    with pytest.raises(AnalysisException, match="absent"):
        read_csv_folder(spark, str(tmp_path / "absent"))


def test_line_numbers_of_a_file_in_many_blocks(spark, tmp_path):
    (tmp_path / "big.csv").write_text("".join(f"line {k}\n" for k in range(1, 5001)))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "4096")
        lines = numbered_lines(spark, str(tmp_path))
        assert lines.filter("text <> concat('line ', line)").isEmpty() and lines.count() == 5000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
