"""Feature encoders as ``pyspark.ml`` estimators.

Each estimator learns its statistics with one aggregation over the rows it is
fitted on (the training rows) and returns a model whose ``transform`` is a pure
column projection, so scoring never shuffles and validation rows never change
what was learned.

* :class:`CyclicalEncoder`  ``c_sin``/``c_cos`` of ``2*pi*c/period``
* :class:`MedianImputer`    exact medians of numeric columns
* :class:`ModeImputer`      most frequent level, ties to the smallest
* :class:`StandardScaler`   mean and population standard deviation (1 when 0)
* :class:`OneHotDropFirst`  indicators for sorted levels, the first dropped
* :class:`DesignMatrix`     the GLM or tree design matrix composed of the above
"""

from __future__ import annotations

import math
import numbers
import re
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from demandspark.functions.numeric import finite_or_null
from demandspark.operators.quantiles import exact_quantiles
from demandspark.schema import BINARY_FEATURES, CYCLICAL_PERIODS, NUMERIC_FEATURES


def _require(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not in the table: {missing}")


def column_name(feature: str, level: str) -> str:
    """A safe lower-case column name for a feature level (``No Holiday`` -> ``no_holiday``)."""
    return f"{feature}_{re.sub(r'[^0-9a-z]+', '_', str(level).lower()).strip('_')}"


# ---------------------------------------------------------------- cyclical

def _check_period(column: str, period) -> float:
    if isinstance(period, bool) or not isinstance(period, numbers.Real):
        raise TypeError(f"period of {column!r} must be a number, got {period!r}")
    value = float(period)
    if not math.isfinite(value) or value <= 0:
        raise ValueError(f"period of {column!r} must be finite and positive, got {period!r}")
    return value


class CyclicalEncoder(Estimator):
    """Encode periodic columns as points on the unit circle.

    ``fit`` checks the columns and periods: ``KeyError`` for a column missing from
    the table or from ``periods``, ``TypeError`` for a non-numeric period and
    ``ValueError`` for a period that is not finite and positive.
    """

    def __init__(self, columns: Sequence[str], periods: Mapping[str, float], drop_original: bool = False):
        super().__init__()
        self.columns = list(columns)
        self.periods = dict(periods)
        self.drop_original = drop_original

    def _fit(self, df: DataFrame) -> "CyclicalEncoderModel":
        _require(df, self.columns)
        periods = {}
        for c in self.columns:
            if c not in self.periods:
                raise KeyError(f"no period given for column {c!r}")
            periods[c] = _check_period(c, self.periods[c])
            if not isinstance(df.schema[c].dataType, NumericType):
                raise TypeError(f"column {c!r} is not numeric")
        return CyclicalEncoderModel(self.columns, periods, self.drop_original, list(df.columns))


class CyclicalEncoderModel(Model):
    def __init__(self, columns, periods, drop_original, input_columns):
        super().__init__()
        self.columns, self.periods, self.drop_original = columns, periods, drop_original
        self.input_columns = input_columns

    def _transform(self, df: DataFrame) -> DataFrame:
        _require(df, self.columns)
        new = {}
        for c in self.columns:
            angle = F.lit(2 * math.pi) * F.col(c).cast("double") / F.lit(self.periods[c])
            new[f"{c}_sin"], new[f"{c}_cos"] = F.sin(angle), F.cos(angle)
        out = df.withColumns(new)
        return out.drop(*self.columns) if self.drop_original else out

    def get_feature_names_out(self, input_features: Sequence[str] | None = None) -> list[str]:
        names = list(input_features) if input_features is not None else list(self.input_columns)
        if self.drop_original:
            names = [n for n in names if n not in self.columns]
        return names + [f"{c}_{s}" for c in self.columns for s in ("sin", "cos")]


# ---------------------------------------------------------------- imputers

class MedianImputer(Estimator):
    """Exact median of each numeric column (NaN and infinity count as missing).

    A column with no present value is dropped from ``columns`` of the model.
    """

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def statistics(self, df: DataFrame) -> DataFrame:
        """feature, median, n_missing, n_present (rows only for columns with a value)."""
        _require(df, self.columns)
        counts = df.agg(*[F.count(finite_or_null(df, c)).alias(f"n{i}") for i, c in enumerate(self.columns)],
                        F.count("*").alias("rows")).first()
        present = {c: counts[f"n{i}"] for i, c in enumerate(self.columns)}
        return df.sparkSession.createDataFrame(
            [(c, median, counts["rows"] - present[c], present[c]) for c, (median,) in exact_quantiles(df, self.columns, [0.5]).items()],
            "feature string, median double, n_missing bigint, n_present bigint")

    def _fit(self, df: DataFrame) -> "ImputerModel":
        rows = self.statistics(df).collect()
        return ImputerModel({r["feature"]: r["median"] for r in rows}, numeric=True)


class ModeImputer(Estimator):
    """Most frequent non-NULL value of each column; ties go to the smallest value."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def statistics(self, df: DataFrame) -> DataFrame:
        """feature, mode, freq, n_missing."""
        from demandspark.operators.profiling import long_format

        _require(df, self.columns)
        long = long_format(df, self.columns, value_cast="string", name_col="feature")
        counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        best_first = Window.partitionBy("feature").orderBy(F.desc("n"), F.asc("value"))
        best = (counts.filter(F.col("value").isNotNull())
                .withColumn("_r", F.row_number().over(best_first)).filter(F.col("_r") == 1)
                .select("feature", F.col("value").alias("mode"), F.col("n").alias("freq")))
        missing = counts.filter(F.col("value").isNull()).select("feature", F.col("n").alias("n_missing"))
        return best.join(missing, "feature", "left").select(
            "feature", "mode", "freq", F.coalesce("n_missing", F.lit(0)).alias("n_missing"))

    def _fit(self, df: DataFrame) -> "ImputerModel":
        rows = self.statistics(df).collect()
        return ImputerModel({r["feature"]: r["mode"] for r in rows}, numeric=False)


class ImputerModel(Model):
    def __init__(self, fill: Mapping[str, object], numeric: bool):
        super().__init__()
        self.fill, self.numeric = dict(fill), numeric

    @property
    def columns(self) -> list[str]:
        return list(self.fill)

    def _transform(self, df: DataFrame) -> DataFrame:
        new = {}
        for c, value in self.fill.items():
            if c not in df.columns:
                continue
            base = finite_or_null(df, c) if self.numeric else F.col(c)
            if self.numeric:
                new[c] = F.coalesce(base.cast("double"), F.lit(float(value)))
            else:
                new[c] = F.coalesce(base.cast("string"), F.lit(str(value)))
        return df.withColumns(new)


# ---------------------------------------------------------------- scaling

class StandardScaler(Estimator):
    """Centre by the mean and scale by the population standard deviation (1 if it is 0)."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def statistics(self, df: DataFrame) -> DataFrame:
        _require(df, self.columns)
        aggs = []
        for i, c in enumerate(self.columns):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        parts = ", ".join(f"'{c}', m{i}, s{i}" for i, c in enumerate(self.columns))
        long = df.agg(*aggs).selectExpr(f"stack({len(self.columns)}, {parts}) as (feature, mean, std)")
        return long.select("feature", "mean",
                           F.when(F.coalesce(F.col("std"), F.lit(0.0)) == 0, 1.0).otherwise(F.col("std")).alias("scale"))

    def _fit(self, df: DataFrame) -> "StandardScalerModel":
        rows = self.statistics(df).collect()
        return StandardScalerModel({r["feature"]: (r["mean"], r["scale"]) for r in rows})


class StandardScalerModel(Model):
    def __init__(self, stats: Mapping[str, tuple[float, float]]):
        super().__init__()
        self.stats = dict(stats)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                               for c, (m, s) in self.stats.items() if c in df.columns})


# ---------------------------------------------------------------- one-hot

class OneHotDropFirst(Estimator):
    """Indicator columns for the sorted levels of each column, the first level dropped.

    Integer columns sort numerically, text by code point.  An unseen level
    encodes as all zeros, like the dropped one.  Output columns are named by
    :func:`column_name`.
    """

    def __init__(self, columns: Sequence[str], keep_input: bool = False):
        super().__init__()
        self.columns = list(columns)
        self.keep_input = keep_input

    def statistics(self, df: DataFrame) -> DataFrame:
        """feature, level, position, dropped, output_column (feature + '_' + level).

        One aggregation finds the distinct levels of all columns; positions are
        assigned on the driver from that small table.
        """
        _require(df, self.columns)
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in self.columns)
        levels = (df.selectExpr(f"stack({len(self.columns)}, {pairs}) as (feature, level)")
                  .filter(F.col("level").isNotNull()).distinct().collect())
        numeric = {c: isinstance(df.schema[c].dataType, NumericType) for c in self.columns}
        rows = []
        for c in self.columns:
            lv = [r["level"] for r in levels if r["feature"] == c]
            lv.sort(key=(lambda v: (float(v), v)) if numeric[c] else None)
            rows += [(c, v, i + 1, i == 0, None if i == 0 else f"{c}_{v}") for i, v in enumerate(lv)]
        return df.sparkSession.createDataFrame(
            rows, "feature string, level string, position int, dropped boolean, output_column string")

    def _fit(self, df: DataFrame) -> "OneHotModel":
        rows = sorted(self.statistics(df).collect(), key=lambda r: (self.columns.index(r["feature"]), r["position"]))
        kept = [(r["feature"], r["level"]) for r in rows if not r["dropped"]]
        return OneHotModel(kept, self.columns, self.keep_input)


class OneHotModel(Model):
    def __init__(self, kept: Sequence[tuple[str, str]], columns: Sequence[str], keep_input: bool):
        super().__init__()
        self.kept, self.columns, self.keep_input = list(kept), list(columns), keep_input

    @property
    def output_columns(self) -> list[str]:
        return [column_name(f, lvl) for f, lvl in self.kept]

    def _transform(self, df: DataFrame) -> DataFrame:
        new = {column_name(f, lvl): F.when(F.col(f).cast("string") == F.lit(lvl), 1.0).otherwise(0.0)
               for f, lvl in self.kept}
        out = df.withColumns(new)
        return out if self.keep_input else out.drop(*self.columns)


# ---------------------------------------------------------------- design matrices

CYCLICAL_OUTPUTS = [f"{c}_{s}" for c in CYCLICAL_PERIODS for s in ("sin", "cos")]


class DesignMatrix(Estimator):
    """The 15-column design matrix of the GLM (``kind="glm"``) or the boosted trees (``"tree"``).

    GLM: numeric and sin/cos columns are median-imputed and standardised; the
    binary columns and ``holiday`` become indicators.  Tree: no scaling; numeric
    binary columns stay numbers, text ones become indicators.  Every statistic
    is learned on the rows passed to ``fit``.  Listed columns absent from the
    table are skipped, but every cyclical column must be present.
    """

    def __init__(self, kind: str = "glm", numeric: Sequence[str] = NUMERIC_FEATURES,
                 periods: Mapping[str, float] = CYCLICAL_PERIODS,
                 binary: Sequence[str] = BINARY_FEATURES, categorical: Sequence[str] = (),
                 scale: bool | None = None):
        super().__init__()
        self.scale = (kind == "glm") if scale is None else scale
        if kind not in ("glm", "tree"):
            raise ValueError(f"kind must be 'glm' or 'tree', got {kind!r}")
        self.kind = kind
        self.numeric, self.periods = list(numeric), dict(periods)
        self.binary, self.categorical = list(binary), list(categorical)

    def _fit(self, df: DataFrame) -> "DesignMatrixModel":
        cyc = CyclicalEncoder(list(self.periods), self.periods, drop_original=False).fit(df)
        enc = cyc.transform(df)
        numeric = [c for c in self.numeric if c in df.columns]
        sincos = [f"{c}_{s}" for c in self.periods for s in ("sin", "cos")]
        binary = [c for c in self.binary if c in df.columns]
        if self.kind == "glm":
            to_numeric, to_indicator = numeric + sincos, [c for c in self.categorical if c in df.columns] + binary
        else:
            num_bin = [c for c in binary if isinstance(df.schema[c].dataType, NumericType)]
            text_bin = [c for c in binary if c not in num_bin]
            to_numeric = numeric + num_bin + sincos
            to_indicator = [c for c in self.categorical if c in df.columns] + text_bin
        med = MedianImputer(to_numeric).fit(enc)
        mode = ModeImputer(to_indicator).fit(enc) if to_indicator else ImputerModel({}, numeric=False)
        filled = mode.transform(med.transform(enc))
        scaler = StandardScaler(to_numeric).fit(filled) if self.scale else None
        onehot = OneHotDropFirst(to_indicator, keep_input=True).fit(filled) if to_indicator else None
        return DesignMatrixModel(cyc, med, mode, scaler, onehot, [c for c in to_numeric if c in med.fill])


class DesignMatrixModel(Model):
    def __init__(self, cyc, med, mode, scaler, onehot, numeric_out):
        super().__init__()
        self.cyc, self.med, self.mode, self.scaler, self.onehot = cyc, med, mode, scaler, onehot
        self.numeric_out = list(numeric_out)

    @property
    def feature_columns(self) -> list[str]:
        return self.numeric_out + (self.onehot.output_columns if self.onehot else [])

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.mode.transform(self.med.transform(self.cyc.transform(df)))
        if self.scaler is not None:
            out = self.scaler.transform(out)
        if self.onehot is not None:
            out = self.onehot.transform(out)
        return out.withColumns({c: F.col(c).cast("double") for c in self.numeric_out})

    def design(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Only ``keep`` columns and the design columns, in design order."""
        return self._transform(df).select(*keep, *self.feature_columns)
