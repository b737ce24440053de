"""Partial cross-product sums, computed per partition and merged by Spark.

Correlations and GLM fits need sums such as sum(w * x_i * x_j) over all rows for
every pair of columns.  Written as SQL aggregates that is hundreds of aggregate
buffers, beyond what whole-stage code generation compiles, and several times
slower than one BLAS call per Arrow batch.  So each partition multiplies its
batch matrices with NumPy and emits one small (group, i, j, value) table; Spark
then sums those across partitions with an ordinary grouped aggregation.  Only
the merged p x p matrices (per group) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOMENTS = ("n", "sx", "sxx", "sxy")


def _group_frames(pdf: pd.DataFrame, group_cols: Sequence[str]):
    if not group_cols:
        yield (), pdf
        return
    for key, part in pdf.groupby(list(group_cols), sort=False, dropna=False):
        yield (key if isinstance(key, tuple) else (key,)), part


def _key_tuple(row, group_cols):
    return tuple(row[g] for g in group_cols)


def pairwise_moments(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = (),
                     shift: dict | None = None) -> dict[tuple, dict[str, np.ndarray]]:
    """Pairwise-complete moments of ``columns`` per group.

    For each group returns p x p matrices: ``n`` (rows where both are present),
    ``sx`` [i, j] = sum of x_i over rows where x_j is present, ``sxx`` likewise of
    x_i**2, and ``sxy`` = sum of x_i * x_j over rows where both are present.
    Values are shifted by ``shift[group][i]`` (e.g. the column mean) before
    summing, which keeps the sums well conditioned.
    """
    cols = list(columns)
    groups = list(group_cols)
    p = len(cols)
    shifts = shift or {}

    def per_partition(batches):
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            for key, part in _group_frames(pdf, groups):
                x = part[cols].to_numpy(dtype=np.float64, na_value=np.nan)
                x = x - np.asarray(shifts.get(key, np.zeros(p)), dtype=np.float64)
                m = (~np.isnan(x)).astype(np.float64)
                x0 = np.where(m > 0, x, 0.0)
                block = np.stack([m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0])
                acc[key] = acc.get(key, 0) + block
        rows = []
        for key, block in acc.items():
            k, i, j = np.indices(block.shape)
            frame = pd.DataFrame({"_k": k.ravel(), "_i": i.ravel(), "_j": j.ravel(), "_v": block.ravel()})
            for g, value in zip(groups, key):
                frame[g] = value
            rows.append(frame)
        if rows:
            yield pd.concat(rows, ignore_index=True)

    schema = ", ".join([f"`{g}` {df.schema[g].dataType.simpleString()}" for g in groups]
                       + ["_k int", "_i int", "_j int", "_v double"])
    numeric = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in cols])
    sums = (numeric.mapInPandas(per_partition, schema)
            .groupBy(*groups, "_k", "_i", "_j").agg(F.sum("_v").alias("_v")).collect())
    out: dict[tuple, dict[str, np.ndarray]] = {}
    for row in sums:
        key = _key_tuple(row, groups)
        mats = out.setdefault(key, {name: np.zeros((p, p)) for name in MOMENTS})
        mats[MOMENTS[row["_k"]]][row["_i"], row["_j"]] = row["_v"]
    return out


def pearson_from_moments(m: dict[str, np.ndarray]) -> np.ndarray:
    """Pearson correlation matrix (NaN where undefined) from :func:`pairwise_moments`."""
    n, sx, sxx, sxy = m["n"], m["sx"], m["sxx"], m["sxy"]
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_i = sx / n
        mean_j = sx.T / n
        cov = sxy / n - mean_i * mean_j
        var_i = sxx / n - mean_i ** 2
        var_j = sxx.T / n - mean_j ** 2
        # Each variance is judged by its own column's magnitude: the columns may differ in scale.
        defined = (n > 1) & (var_i > 1e-12 * sxx / n) & (var_j > 1e-12 * sxx.T / n)
        r = np.where(defined, cov / np.sqrt(np.where(defined, var_i * var_j, 1.0)), np.nan)
    r = np.clip(r, -1.0, 1.0)
    diag = np.diag(defined).copy()
    np.fill_diagonal(r, np.where(diag, 1.0, np.nan))
    return (r + r.T) / 2 if r.size else r
