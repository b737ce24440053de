"""Bootstrap confidence intervals of group means.

A resample with replacement is replaced by Poisson(1) weights per row (the
Poisson bootstrap).  Rows of a group that share a value are interchangeable, so
the table is first reduced to (group, value, multiplicity c); the weight of a
value in one resample is then one Poisson(c) draw.  The work therefore follows
the number of distinct values per group, not the number of rows, and a group
holding a third of the table costs no more than any other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _resample_sums(seed: int, resamples: int):
    """Per task and group the sums of weights and of weighted values in every resample."""
    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            for group, part in pdf.groupby("group", sort=False):
                sums = np.zeros((2, resamples))
                for value, rows in zip(part["value"].to_numpy(np.float64), part["c"].to_numpy(np.float64)):
                    own_seed = zlib.crc32(f"{group}|{value!r}".encode())
                    weights = np.random.default_rng([seed, own_seed]).poisson(rows, resamples)
                    sums += weights, weights * value
                yield pd.DataFrame({"group": group, "resample": np.arange(resamples), "sum_w": sums[0], "sum_wy": sums[1]})
    return draw


def group_mean_ci(df: DataFrame, group_col: str, value_col: str, resamples: int = 1000,
                  level: float = 0.95, seed: int = 42) -> DataFrame:
    """Mean and percentile-bootstrap interval of ``value_col`` per group.

    Output: group, rows, mean (exact), ci_low, ci_high.  The weights of a value follow from
    the seed, its group and the value itself, so tasks can draw them wherever the value is
    and Spark adds up the sums of the resamples; no task needs all values of a group.
    """
    y = F.col(value_col).cast("double")
    base = df.filter(F.col(value_col).isNotNull())
    stats = base.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"), F.avg(y).alias("mean"))
    values = base.groupBy(F.col(group_col).cast("string").alias("group"), y.alias("value")).agg(
        F.count(F.lit(1)).cast("double").alias("c"))
    draws = (values.mapInPandas(_resample_sums(seed, resamples), "group string, resample long, sum_w double, sum_wy double")
             .groupBy("group", "resample").agg(F.sum("sum_w").alias("sum_w"), F.sum("sum_wy").alias("sum_wy")))
    means = draws.filter(F.col("sum_w") > 0).select("group", (F.col("sum_wy") / F.col("sum_w")).alias("m"))
    tail = (1 - level) / 2
    ci = means.groupBy("group").agg(F.percentile("m", [tail, 1 - tail]).alias("q"))
    out = stats.join(ci, stats[group_col].cast("string") == ci["group"], "left")
    return out.select(
        group_col, "rows", "mean",
        F.least(F.coalesce(F.col("q")[0], F.col("mean")), F.col("mean")).alias("ci_low"),
        F.greatest(F.coalesce(F.col("q")[1], F.col("mean")), F.col("mean")).alias("ci_high"))
