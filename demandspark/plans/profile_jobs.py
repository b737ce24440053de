"""Profiling jobs over the cleaned readings: distributions, frequencies,
hourly and seasonal profiles, and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.operators import profiling as P
from demandspark.operators.bootstrap import group_mean_ci
from demandspark.plans.common import cleaned, functioning
from demandspark.schema import CLEAN_NUMERIC, MEASURES, NUMERIC_FEATURES, TARGET
from demandspark.sources.tables import read_table

SEASON_ORDER = ("Winter", "Spring", "Summer", "Autumn")
CORRELATION_COLUMNS = CLEAN_NUMERIC
CITY_DRIVERS = ("hour", "temperature", "humidity", "wind_speed", "visibility", "dew_point_temp",
                "solar_radiation", "rainfall", "snowfall", "month", "day_of_week")


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rentals per hour of day over all cleaned rows."""
    return P.group_means(cleaned(spark, tables_dir), ["hour"], TARGET)


def hour_season_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rentals per observed (hour, season) pair."""
    return P.group_means(cleaned(spark, tables_dir), ["hour", "seasons"], TARGET)


def city_hour_season_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rentals per city, season and hour on functioning rows, with city names."""
    v = functioning(cleaned(spark, tables_dir))
    prof = v.groupBy("city_code", "seasons", "hour").agg(
        F.count_distinct("station_id").alias("stations"), F.count(F.lit(1)).alias("rows"),
        F.avg(TARGET).alias("mean_count"))
    cities = read_table(spark, tables_dir, "cities").select("city_code", "city_name")
    return prof.join(cities, "city_code", "left").select(
        "city_code", "city_name", "seasons", "hour", "stations", "rows", "mean_count")


def mean_target_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rentals per level of the temporal and indicator columns."""
    return P.mean_target_by_level(
        cleaned(spark, tables_dir),
        ["month", "hour", "seasons", "day_of_week", "functioning_day", "holiday"], TARGET)


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of each numeric cleaned column."""
    return P.numeric_summary(cleaned(spark, tables_dir), CLEAN_NUMERIC)


def categorical_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, distinct values, top value and its frequency of each text column."""
    return P.categorical_summary(cleaned(spark, tables_dir),
                                 ["city_code", "seasons", "holiday", "functioning_day"])


def category_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per season (fixed order), holiday and functioning-day level."""
    return P.category_frequencies(cleaned(spark, tables_dir), ["seasons", "holiday", "functioning_day"],
                                  orders={"seasons": SEASON_ORDER})


def zero_inflation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of rainfall and snowfall is exactly zero."""
    return P.zero_inflation(cleaned(spark, tables_dir), {
        "rainfall": ("rain_binary", "No Rainfall", "Rainfall > 0"),
        "snowfall": ("snow_binary", "No Snowfall", "Snowfall > 0"),
    })


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin histogram of the target and 30-bin histograms of the weather columns."""
    bins = {TARGET: 50, **{c: 30 for c in MEASURES if c != TARGET}}
    return P.histograms(cleaned(spark, tables_dir), bins)


def positive_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bin histograms of rainfall and snowfall amounts above zero."""
    v = cleaned(spark, tables_dir)
    parts = [P.histograms(v.filter(F.col(m) > 0), {m: 20}, name_col="measure") for m in ("rainfall", "snowfall")]
    return parts[0].unionByName(parts[1])


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of rentals on 200 points, scaled to a 50-bin histogram."""
    return P.kernel_density(cleaned(spark, tables_dir), TARGET, points=200, hist_bins=50)


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the target and weather columns."""
    return P.box_statistics(cleaned(spark, tables_dir), MEASURES)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric cleaned columns, target first."""
    return P.correlation_pairs(cleaned(spark, tables_dir), CORRELATION_COLUMNS)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each numeric column with the target, ranked."""
    return P.target_correlations(cleaned(spark, tables_dir), TARGET, CORRELATION_COLUMNS)


def city_target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, correlation of rentals with each weather and calendar column."""
    v = functioning(cleaned(spark, tables_dir))
    return P.target_correlations(v, TARGET, CITY_DRIVERS, group_by=["city_code"]).select(
        "city_code", "column", "corr", "rank")


def target_vs_continuous_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean and max target per 20-bin slice of each continuous weather feature."""
    features = ["temperature", "humidity", "wind_speed", "visibility", "dew_point_temp", "solar_radiation"]
    assert set(features) == set(NUMERIC_FEATURES)
    return P.binned_target(cleaned(spark, tables_dir), features, TARGET, bins=20)


def approx_target_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99% quantiles of rentals per city (mergeable sketches)."""
    probs = [0.5, 0.9, 0.99]
    v = cleaned(spark, tables_dir)
    q = v.groupBy("city_code").agg(F.count(F.lit(1)).alias("rows"),
                                   F.percentile_approx(TARGET, probs, accuracy).alias("q"))
    parts = ", ".join(f"CAST({p} AS DOUBLE), q[{i}]" for i, p in enumerate(probs))
    return q.selectExpr("city_code", "rows", f"stack({len(probs)}, {parts}) as (p, value)").select(
        "city_code", "p", "rows", F.col("value").cast("bigint").alias("value"))


def group_mean_bootstrap_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rentals per season with a 95% bootstrap interval (1,000 resamples)."""
    return group_mean_ci(cleaned(spark, tables_dir), "seasons", TARGET, resamples=1000, seed=42)
