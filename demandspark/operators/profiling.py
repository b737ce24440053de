"""Distribution, frequency and correlation profiles of a table.

Every profile is one or two aggregations over the table.  When a second pass
needs numbers from the first (bin ranges, box fences), the first pass returns a
handful of statistics to the driver and the second uses them as literals, so no
row-level data ever leaves the executors and no join against the table is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions.binning import equal_width_bin
from demandspark.operators.quantiles import exact_quantiles


def _stack(columns: Sequence[str], value_cast: str | None = "double",
           name_col: str = "column", value_col: str = "value") -> str:
    cast = (lambda c: f"CAST(`{c}` AS {value_cast})") if value_cast else (lambda c: f"`{c}`")
    pairs = ", ".join(f"'{c}', {cast(c)}" for c in columns)
    return f"stack({len(columns)}, {pairs}) as ({name_col}, {value_col})"


def long_format(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                value_cast: str | None = "double", name_col: str = "column",
                value_col: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows, keeping ``keep`` columns alongside."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not in the table: {missing}")
    return df.selectExpr(*[f"`{k}`" for k in keep], _stack(columns, value_cast, name_col, value_col))


# ---------------------------------------------------------------- summaries

def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles are exact, interpolated at position (n - 1) * p (see :mod:`.quantiles`).
    """
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    return df.sparkSession.createDataFrame(
        [(c, r[f"c{i}"], r[f"m{i}"], r[f"s{i}"], r[f"lo{i}"], *quartiles.get(c, [None] * 3), r[f"hi{i}"]) for i, c in enumerate(columns)],
        "column string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double")


def categorical_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smallest) and its rows."""
    freq = long_format(df, columns, value_cast="string").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    present = freq.filter(F.col("value").isNotNull())
    best = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    top = present.withColumn("_r", F.row_number().over(best)).filter("_r = 1").select(
        "column", F.col("value").alias("top"), F.col("n").alias("freq"))
    stats = present.groupBy("column").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"))
    return stats.join(top, "column").select(
        "column", F.col("count").cast("bigint"), F.col("unique").cast("bigint"), "top", "freq")


def category_frequencies(df: DataFrame, columns: Sequence[str],
                         orders: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Rows per level of each column.

    With an order for a column only its listed levels appear, in that order and
    absent ones with 0; otherwise every present level, sorted by code point.
    ``share`` is rows divided by all rows of the table.
    """
    if not columns:
        raise ValueError("no columns given")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not in the table: {missing}")
    orders = dict(orders or {})
    spark = df.sparkSession
    counts = long_format(df, columns, value_cast="string", value_col="level").groupBy(
        "column", "level").agg(F.count(F.lit(1)).alias("rows"))
    total = df.count()
    listed = [(c, lvl, i + 1) for c in columns if c in orders for i, lvl in enumerate(orders[c])]
    pieces = []
    if listed:
        wanted = spark.createDataFrame(listed, "column string, level string, position int")
        pieces.append(wanted.join(counts, ["column", "level"], "left")
                      .select("column", "level", "position", F.coalesce("rows", F.lit(0)).alias("rows")))
    free = [c for c in columns if c not in orders]
    if free:
        pos = F.row_number().over(Window.partitionBy("column").orderBy("level"))
        pieces.append(counts.filter(F.col("column").isin(free) & F.col("level").isNotNull())
                      .select("column", "level", pos.cast("int").alias("position"), "rows"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return out.select("column", "level", "position", F.col("rows").cast("bigint"), share.alias("share"))


def zero_inflation(df: DataFrame, measures: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """Count and proportion of zero and positive rows for each measure.

    ``measures`` maps a measure name to (flag column, label for 0, label for 1).
    Both labels are always reported.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, (flag, _, _) in measures.items():
        aggs += [F.count_if(F.col(flag) == 0).alias(f"{name}_0"), F.count_if(F.col(flag) == 1).alias(f"{name}_1")]
    row = df.agg(*aggs)
    parts = ", ".join(f"'{name}', '{l0}', `{name}_0`, '{name}', '{l1}', `{name}_1`"
                      for name, (_, l0, l1) in measures.items())
    out = row.selectExpr(f"stack({2 * len(measures)}, {parts}) as (measure, label, count)", "_n")
    return out.select("measure", "label", "count",
                      F.try_divide(F.col("count").cast("double"), F.col("_n")).alias("proportion"))


def group_means(df: DataFrame, by: Sequence[str], target: str, mean_col: str = "mean_count",
                rows_col: str = "rows") -> DataFrame:
    """Mean of ``target`` and rows per observed combination of ``by``."""
    return df.groupBy(*by).agg(F.avg(target).alias(mean_col), F.count(F.lit(1)).alias(rows_col))


def mean_target_by_level(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Mean target and rows per (feature, level present), the level as text."""
    long = long_format(df, features, keep=[target], value_cast="string",
                       name_col="feature", value_col="level")
    return long.groupBy("feature", "level").agg(F.avg(target).alias("mean_target"),
                                                 F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- histograms

def _ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def _widen(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def histograms(df: DataFrame, bins: Mapping[str, int], name_col: str = "column",
               count_col: str = "count") -> DataFrame:
    """Equal-width histograms over each column's min to max, empty bins included.

    Bin i covers [lo + (i-1)w, lo + i*w) and the maximum falls in the last bin; a
    constant column uses value -/+ 0.5.  A column with no values has no rows.
    """
    spark = df.sparkSession
    columns = list(bins)
    ranges = {c: r for c, r in _ranges(df, columns).items() if r[0] is not None}
    if not ranges:
        return spark.createDataFrame([], f"{name_col} string, bin int, bin_low double, bin_high double, {count_col} bigint")
    grid_rows = []
    for c, (lo, hi) in ranges.items():
        lo, hi = _widen(lo, hi)
        w = (hi - lo) / bins[c]
        grid_rows += [(c, i, lo + (i - 1) * w, lo + i * w) for i in range(1, bins[c] + 1)]
    grid = spark.createDataFrame(grid_rows, f"{name_col} string, bin int, bin_low double, bin_high double")
    present = [c for c in columns if c in ranges]
    binned = []                                 # each column only by its own range, before the columns become rows
    for c in present:
        lo, hi = _widen(*ranges[c])
        x = F.col(f"`{c}`").cast("double")
        binned += [F.lit(c), F.when(x.isNotNull(), equal_width_bin(x, F.lit(lo), F.lit(hi), bins[c]))]
    long = df.select(F.stack(F.lit(len(present)), *binned).alias(name_col, "bin"))
    counts = long.filter(F.col("bin").isNotNull()).groupBy(name_col, "bin").agg(F.count(F.lit(1)).alias(count_col))
    return (grid.join(counts, [name_col, "bin"], "left")
            .select(name_col, "bin", "bin_low", "bin_high", F.coalesce(count_col, F.lit(0)).alias(count_col)))


def binned_target(df: DataFrame, features: Sequence[str], target: str, bins: int = 20) -> DataFrame:
    """Rows, mean target and max target per non-empty equal-width bin of each feature."""
    ranges = {c: r for c, r in _ranges(df, features).items() if r[0] is not None}
    present = [c for c in features if c in ranges]
    long = long_format(df, present, keep=[target], name_col="feature").filter(F.col("value").isNotNull())
    bin_expr = lo_expr = w_expr = None
    for c in present:
        lo, hi = _widen(*ranges[c])
        e = equal_width_bin(F.col("value"), F.lit(lo), F.lit(hi), bins)
        cond = F.col("feature") == c
        bin_expr = F.when(cond, e) if bin_expr is None else bin_expr.when(cond, e)
        lo_expr = F.when(cond, F.lit(lo)) if lo_expr is None else lo_expr.when(cond, F.lit(lo))
        w_expr = F.when(cond, F.lit((hi - lo) / bins)) if w_expr is None else w_expr.when(cond, F.lit((hi - lo) / bins))
    out = long.groupBy("feature", bin_expr.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(target).alias("mean_target"), F.max(target).alias("max_target"))
    out = out.withColumns({"_lo": lo_expr, "_w": w_expr})
    return out.select("feature", "bin",
                      (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
                      "rows", "mean_target", "max_target")


def joint_bins(df: DataFrame, x: str, y: str, bins: int = 20, x_bin: str = "x_bin",
               y_bin: str = "y_bin") -> DataFrame:
    """2-D counts over a shared range: [least of minima, greatest of maxima]."""
    row = df.agg(F.least(F.min(F.col(x).cast("double")), F.min(F.col(y).cast("double"))).alias("lo"),
                 F.greatest(F.max(F.col(x).cast("double")), F.max(F.col(y).cast("double"))).alias("hi")).first()
    if row["lo"] is None:
        spark = df.sparkSession
        return spark.createDataFrame([], f"{x_bin} int, {y_bin} int, rows bigint, lo double, hi double")
    lo, hi = float(row["lo"]), float(row["hi"])
    blo, bhi = _widen(lo, hi)
    return (df.groupBy(equal_width_bin(F.col(x).cast("double"), F.lit(blo), F.lit(bhi), bins).alias(x_bin),
                       equal_width_bin(F.col(y).cast("double"), F.lit(blo), F.lit(bhi), bins).alias(y_bin))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumns({"lo": F.lit(lo), "hi": F.lit(hi)}))


# ---------------------------------------------------------------- shapes

def box_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts."""
    spark = df.sparkSession
    fences = {}
    for c, (q1, med, q3) in exact_quantiles(df, columns, [0.25, 0.5, 0.75]).items():
        iqr = q3 - q1
        fences[c] = (q1, med, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    if not fences:
        return spark.createDataFrame([], "column string, q1 double, median double, q3 double, iqr double, "
                                         "lower_whisker double, upper_whisker double, outliers bigint")
    aggs = []
    for i, (c, (_, _, _, _, lo, hi)) in enumerate(fences.items()):
        x = F.col(c).cast("double")
        inside = x.between(F.lit(lo), F.lit(hi))
        aggs += [F.min(F.when(inside, x)).alias(f"lw{i}"), F.max(F.when(inside, x)).alias(f"uw{i}"),
                 F.count_if(x.isNotNull() & ~inside).alias(f"o{i}")]
    row = df.agg(*aggs).first()
    out = [(c, q1, med, q3, iqr, row[f"lw{i}"], row[f"uw{i}"], row[f"o{i}"])
           for i, (c, (q1, med, q3, iqr, _, _)) in enumerate(fences.items())]
    return spark.createDataFrame(out, "column string, q1 double, median double, q3 double, iqr double, "
                                      "lower_whisker double, upper_whisker double, outliers bigint")


def kernel_density(df: DataFrame, column: str, points: int = 200, hist_bins: int = 50) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth over ``points`` grid points.

    Rows are first reduced to (value, multiplicity), so the grid is evaluated per
    distinct value rather than per row; ``scaled_count`` matches a histogram of
    ``hist_bins`` bins over the same range.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"),
                F.max(x).alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    schema = "point int, x double, density double, scaled_count double"
    if not n or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    values = df.groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c")).filter(F.col("v").isNotNull())
    grid = values.select("v", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    g = F.lit(lo) + (F.col("point") - 1).cast("double") * F.lit(step)
    norm = n * h * math.sqrt(2 * math.pi)
    contrib = F.col("c") * F.exp(-F.pow((g - F.col("v")) / F.lit(h), 2) / 2)
    out = grid.groupBy("point").agg(F.sum(contrib).alias("_k"))
    density = F.col("_k") / F.lit(norm)
    return out.select(F.col("point").cast("int"), g.alias("x"), density.alias("density"),
                      (density * F.lit(n * (hi - lo) / hist_bins)).alias("scaled_count"))


# ---------------------------------------------------------------- correlation

def correlation_matrices(df: DataFrame, columns: Sequence[str],
                         group_by: Sequence[str] = ()) -> dict[tuple, "np.ndarray"]:
    """Pairwise-complete Pearson matrices per group (NaN where a column is constant).

    Two passes: column means per group (one small aggregation), then the
    mean-shifted cross products of :func:`demandspark.operators.gram.pairwise_moments`.
    """
    from demandspark.operators.gram import pairwise_moments, pearson_from_moments

    means = df.groupBy(*group_by).agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}")
                                        for i, c in enumerate(columns)]).collect()
    shift = {tuple(r[g] for g in group_by): [r[f"m{i}"] or 0.0 for i in range(len(columns))] for r in means}
    moments = pairwise_moments(df, columns, group_by, shift)
    return {k: pearson_from_moments(m) for k, m in moments.items()}


def _nan_to_none(x: float) -> float | None:
    return None if x is None or math.isnan(x) else float(x)


def correlation_pairs(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair (a, b) with 1-based positions.

    Constant columns give NULL instead of a division error; the diagonal is
    exactly 1 for non-constant columns and the matrix is exactly symmetric.
    """
    mats = correlation_matrices(df, columns, group_by)
    rows = [(*key, a, b, i + 1, j + 1, _nan_to_none(r[i, j]))
            for key, r in mats.items() for i, a in enumerate(columns) for j, b in enumerate(columns)]
    groups = [f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group_by]
    schema = ", ".join(groups + ["a string", "b string", "a_position int", "b_position int", "corr double"])
    return df.sparkSession.createDataFrame(rows, schema)


def target_correlations(df: DataFrame, target: str, columns: Sequence[str],
                        group_by: Sequence[str] = ()) -> DataFrame:
    """Correlation of each column with ``target``, ranked by value (NULLs last, ties by name)."""
    names = [target] + [c for c in columns if c != target]
    mats = correlation_matrices(df, names, group_by)
    rows = []
    for key, r in mats.items():
        vals = [(c, _nan_to_none(r[0, names.index(c)])) for c in columns]
        ordered = sorted(vals, key=lambda cv: (cv[1] is None, -(cv[1] or 0.0), cv[0]))
        rows += [(*key, c, v, rank + 1) for rank, (c, v) in enumerate(ordered)]
    groups = [f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group_by]
    schema = ", ".join(groups + ["column string", "corr double", "rank int"])
    return df.sparkSession.createDataFrame(rows, schema)
