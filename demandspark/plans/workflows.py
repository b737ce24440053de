"""End-to-end workflows: profiling report, result tables, training and evaluation."""

from __future__ import annotations

import itertools
import json
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.operators import explain as X
from demandspark.operators.boosting import TweedieBoosting, cross_validate
from demandspark.operators.features import DesignMatrix
from demandspark.operators.glm import TweedieGLM
from demandspark.operators.metrics import mean_deviances, regression_metrics
from demandspark.operators.splits import kfold_assignment
from demandspark.operators.trees import Settings
from demandspark.plans import baseline_jobs, profile_jobs
from demandspark.plans.common import stored_split, train_rows
from demandspark.plans.glm_jobs import FOLDS, _materialise, grid_search
from demandspark.schema import KEY, MODEL_INPUTS, TARGET
from demandspark.session import run_dir
from demandspark.sources.results import read_result, write_table
from demandspark.sources.shared import load_parameters, save_parameters

POWER = 1.5
SEED = 42

# The boosted-tree search space: 5 x 4 x 4 x 4 = 320 settings.
BOOSTING_SPACE = {
    "learning_rate": (0.01, 0.02, 0.03, 0.05, 0.1),
    "n_estimators": (300, 500, 800, 1200),
    "num_leaves": (15, 31, 63, 127),
    "min_child_weight": (1e-3, 1e-2, 0.1, 1.0),
}

PROFILES = ("hourly_profile", "hour_season_profile", "city_hour_season_profile", "mean_target_by_category",
            "numeric_summary", "categorical_summary", "category_frequencies", "zero_inflation_table",
            "histogram", "positive_distribution", "kernel_density", "box_statistics", "correlation_matrix",
            "target_correlations", "city_target_correlations", "target_vs_continuous_bins",
            "approx_target_quantiles", "group_mean_bootstrap_ci")


def eda_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every profile of the cleaned readings, store each as a parquet result table
    and return an index (profile, rows, path)."""
    out = run_dir(spark, "eda-report")
    index = []
    for name in PROFILES:
        path = f"{out}/{name}"
        write_table(getattr(profile_jobs, name)(spark, tables_dir), path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "profile string, rows bigint, path string")


def _identical(written: DataFrame, read: DataFrame) -> bool:
    cols = written.columns
    a, b = written.select(*cols), read.select(*cols)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def save_results_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the metrics as JSON and the importances as CSV with a header to fresh
    folders, read them back and compare.  The GLM's best parameters are written as
    JSON, too, and the model is refitted with what is read back."""
    out = run_dir(spark, "results")
    results = []
    for name, fmt, df in (("regression_metrics", "json", baseline_jobs.regression_metrics(spark, tables_dir)),
                          ("permutation_importance", "csv", baseline_jobs.permutation_importance(spark, tables_dir))):
        written = spark.createDataFrame(df.collect(), df.schema)
        path = f"{out}/{name}"
        write_table(written.coalesce(1), path, fmt=fmt)
        back = read_result(spark, path, fmt, schema=written.schema)
        results.append((name, written.count(), back.count(), _identical(written, back)))
    best = tuned_parameters(spark, tables_dir, "glm")
    write_table(spark.createDataFrame([(json.dumps(best),)], "value string").coalesce(1), f"{out}/best_params", fmt="text")
    _, refitted = refit_glm(spark, tables_dir, **json.loads(spark.read.text(f"{out}/best_params").first()[0]))
    write_table(spark.createDataFrame(list(refitted.coefficients.items()), "term string, coefficient double"),
                f"{out}/refit_coefficients", fmt="json")
    return spark.createDataFrame(results, "result string, rows_written bigint, rows_read bigint, identical boolean")


def refit_glm(spark: SparkSession, tables_dir: str, alpha: float = 0.0, l1_ratio: float = 0.0):
    """(design, GLM) refitted on the training rows with the given parameters."""
    train = train_rows(spark, tables_dir)
    design = DesignMatrix("glm").fit(train)
    data = _materialise(spark, design.design(train.withColumn("label", F.col(TARGET)), keep=["label"]), "glm-refit")
    return design, TweedieGLM(design.feature_columns, "label", POWER, alpha, l1_ratio).fit(data)


def refit_boosting(spark: SparkSession, tables_dir: str, **params):
    """(design, boosted trees) refitted on the training rows with the given parameters."""
    train = train_rows(spark, tables_dir)
    design = DesignMatrix("tree").fit(train)
    data = design.design(train.withColumn("label", F.col(TARGET)), keep=["label"])
    return design, TweedieBoosting(design.feature_columns, "label", POWER, **params).fit(data)


class _Piped:
    """A fitted design followed by a fitted model, applied to raw rows."""

    def __init__(self, design, model):
        self.design, self.model = design, model

    def transform(self, df: DataFrame) -> DataFrame:
        raw = df.withColumns({f"_raw_{c}": F.col(c) for c in df.columns if c in MODEL_INPUTS or c == TARGET})
        scored = self.model.transform(self.design.transform(raw))
        restore = {c: F.col(f"_raw_{c}") for c in df.columns if c in MODEL_INPUTS or c == TARGET}
        return scored.withColumns(restore).drop(*[f"_raw_{c}" for c in restore])


def evaluate_models(spark: SparkSession, tables_dir: str, top_n: int = 5) -> DataFrame:
    """Refit both models from their saved parameters, then on validation rows: metrics,
    permutation importance, partial dependence of the tree model's top features and the
    predicted-against-actual grid.  Models without saved parameters are tuned first.
    Each result is stored; the return value is one long table (model, result, key, value)."""
    rows = stored_split(spark, tables_dir)
    val = rows.filter(F.col("sample") == "validation")
    glm = _Piped(*refit_glm(spark, tables_dir, **tuned_parameters(spark, tables_dir, "glm")))
    trees = _Piped(*refit_boosting(spark, tables_dir, **tuned_parameters(spark, tables_dir, "boosting")))
    out = run_dir(spark, "evaluation")
    long = []
    for name, model in (("glm", glm), ("boosting", trees)):
        scored = model.transform(val)
        for r in regression_metrics(scored, TARGET, "prediction", POWER).collect():
            long += [(name, "metrics", k, float(r[k])) for k in ("tweedie_deviance", "rmse", "mae", "r2")]
        imp = X.permutation_importance(model, val, MODEL_INPUTS, KEY, TARGET, POWER, repeats=10, seed=SEED)
        imp = spark.createDataFrame(imp.collect(), imp.schema)
        write_table(imp, f"{out}/{name}_importance", fmt="csv")
        long += [(name, "importance", r["feature"], float(r["importance"])) for r in imp.collect()]
        pva = X.predicted_vs_actual(scored)
        write_table(pva, f"{out}/{name}_predicted_vs_actual")
        if name == "boosting":
            top = [r["feature"] for r in X.top_features(imp, top_n).collect()]
            numeric = [f for f in top if f != "holiday"]
            if numeric:
                pd_num = X.partial_dependence(model, val, numeric)
                write_table(pd_num, f"{out}/partial_dependence")
                long += [(name, f"partial_dependence:{r['feature']}", str(r["x"]), float(r["mean_pred"]))
                         for r in pd_num.collect()]
            if "holiday" in top:
                pd_cat = X.categorical_dependence(model, val, "holiday")
                long += [(name, "partial_dependence:holiday", r["level"], float(r["mean_pred"]))
                         for r in pd_cat.collect()]
    return spark.createDataFrame(long, "model string, result string, key string, value double")


def sample_settings(space: dict = BOOSTING_SPACE, n_iter: int = 20, seed: int = SEED) -> list[dict]:
    """``n_iter`` distinct settings drawn without replacement from the full grid."""
    names = list(space)
    grid = [dict(zip(names, combo)) for combo in itertools.product(*space.values())]
    return random.Random(seed).sample(grid, n_iter)


def search_boosting(spark: SparkSession, tables_dir: str, n_iter: int = 20, folds: int = FOLDS,
                    seed: int = SEED) -> tuple[list[tuple], dict]:
    """``(setting, fold, rows, deviance)`` of randomly drawn settings, and the best setting.

    The best one has the lowest mean deviance over the folds, the first drawn on ties.
    """
    settings = sample_settings(BOOSTING_SPACE, n_iter, seed)
    train = train_rows(spark, tables_dir)
    design = DesignMatrix("tree").fit(train)
    data = design.design(kfold_assignment(train, KEY, folds, seed).withColumn("label", F.col(TARGET)), keep=["fold", "label"])
    scores = cross_validate(data, design.feature_columns, "label", "fold", [Settings(**s) for s in settings], POWER)
    best = min(range(len(settings)), key=lambda i: (sum(d for k, _, _, d in scores if k == i), i))
    return [(settings[i], *rest) for i, *rest in scores], settings[best]


def boosting_random_search(spark: SparkSession, tables_dir: str, n_iter: int = 20, folds: int = FOLDS) -> DataFrame:
    """Cross-validated random search over the boosted-tree settings.

    One row per setting and fold with the deviance of the rows left out, its mean over
    the folds, and whether the setting is the best one, whose parameters are saved.
    """
    scores, best = search_boosting(spark, tables_dir, n_iter, folds)
    save_parameters(spark, tables_dir, "boosting", best)
    rows = []
    for setting, fold, n, deviance in scores:
        mean = sum(d for s, _, _, d in scores if s == setting) / folds
        rows.append((*(setting[k] for k in BOOSTING_SPACE), fold, n, deviance, mean, setting == best))
    return spark.createDataFrame(rows, "learning_rate double, n_estimators int, num_leaves int, min_child_weight double, "
                                       "fold int, n_rows bigint, deviance double, mean_deviance double, is_best boolean")


def tuned_parameters(spark: SparkSession, tables_dir: str, model: str) -> dict:
    """The saved best parameters of ``glm`` or ``boosting``; searched for and saved if there are none yet."""
    found = load_parameters(spark, tables_dir, model)
    if found is None:
        if model == "glm":
            found = dict(zip(("alpha", "l1_ratio"), grid_search(spark, tables_dir)[1]))
        else:
            found = search_boosting(spark, tables_dir)[1]
        save_parameters(spark, tables_dir, model, found)
    return found


def train_and_tune_models(spark: SparkSession, tables_dir: str, n_iter: int = 20) -> DataFrame:
    """Tune both models by cross-validation on the training rows and save their best parameters.

    One row per model: the parameters, their mean deviance over the folds, and the deviance
    of the refitted model on the validation rows, which had no part in the tuning.
    """
    grid, (alpha, l1_ratio), (design, glm) = grid_search(spark, tables_dir)
    scores, best = search_boosting(spark, tables_dir, n_iter)
    save_parameters(spark, tables_dir, "glm", {"alpha": alpha, "l1_ratio": l1_ratio})
    save_parameters(spark, tables_dir, "boosting", best)
    validation = stored_split(spark, tables_dir).filter(F.col("sample") == "validation")
    held_out = [d for s, _, _, d in scores if s == best]
    summary = []
    for name, parameters, cv, model in (
            ("glm", {"alpha": alpha, "l1_ratio": l1_ratio}, grid.filter("is_best").first()["mean_deviance"], _Piped(design, glm)),
            ("boosting", best, sum(held_out) / len(held_out), _Piped(*refit_boosting(spark, tables_dir, **best)))):
        deviance = mean_deviances(model.transform(validation), TARGET, "prediction", [POWER]).first()["mean_deviance"]
        summary.append((name, json.dumps(parameters), float(cv), float(deviance)))
    return spark.createDataFrame(summary, "model string, best_params string, cv_deviance double, holdout_deviance double")
