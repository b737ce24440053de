"""Jobs that clean, validate and inspect the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandspark.functions.numeric import finite_or_null
from demandspark.functions.text import strip_space
from demandspark.operators.cleaning import clean_readings, strict_violations, typed_readings
from demandspark.operators.dedupe import latest_per_key
from demandspark.functions.dates import day_of_week, month_of, parse_day_first
from demandspark.plans.common import cleaned, raw_readings
from demandspark.schema import CATEGORICAL, CLEAN_COLUMNS, MEASURES
from demandspark.session import run_dir
from demandspark.sources.cleaned import load_cleaned
from demandspark.sources.results import write_table


def write_cleaning_run(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean ``raw`` and write the cleaned table, the quarantine and the rule counts.

    Returns the paths written.  The cleaned table replaces any earlier one at
    ``<out_dir>/cleaned``.
    """
    result = clean_readings(raw)
    paths = {
        "cleaned": write_table(result.clean, f"{out_dir}/cleaned"),
        "quarantine": write_table(result.quarantine, f"{out_dir}/quarantine", partition_by=["rule"]),
        "violations": write_table(result.violations.coalesce(1), f"{out_dir}/violations"),
    }
    return paths


def clean_hourly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw readings, persist cleaned rows, quarantine and rule counts,
    and return the stored cleaned table."""
    paths = write_cleaning_run(spark, raw_readings(spark, tables_dir), run_dir(spark, "cleaning"))
    return spark.read.parquet(paths["cleaned"])


def validate_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One violation count per strict rule over all raw rows, and whether all pass.

    Use :func:`demandspark.operators.cleaning.raise_first_violation` on the
    collected report to fail fast before accepting a table.
    """
    return strict_violations(raw_readings(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest arrival per (station, stripped date text, hour), with the number of versions."""
    raw = raw_readings(spark, tables_dir).select("reading_id", "station_id", "date", "hour", "rented_bike_count", "ingested_at",
                                                 strip_space("date").alias("_date_key"))
    latest = latest_per_key(raw, ("station_id", "_date_key", "hour"),
                            ("ingested_at", "reading_id"), count_distinct="reading_id")
    return latest.select("reading_id", "station_id", "date", "hour", "rented_bike_count",
                         "ingested_at", "versions")


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid rows per city and first failed rule, with their share of the city's rows."""
    typed = typed_readings(raw_readings(spark, tables_dir))
    per_rule = typed.groupBy("city_code", "_rule").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("distinct_readings"))
    city_total = F.sum("rows").over(Window.partitionBy("city_code"))
    return (per_rule.withColumn("share", F.col("rows") / city_total)
            .filter(F.col("_rule").isNotNull())
            .select("city_code", F.col("_rule").alias("rule"), "rows", "distinct_readings", "share"))


def normalize_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw category text with its stripped form and row count."""
    raw = raw_readings(spark, tables_dir)
    pairs = ", ".join(f"'{c}', `{c}`" for c in CATEGORICAL)
    long = raw.selectExpr(f"stack({len(CATEGORICAL)}, {pairs}) as (column, raw_value)")
    counts = long.groupBy("column", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column", "raw_value", strip_space("raw_value").alias("clean_value"), "rows")


def hour_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw hour value (NULL included) and whether the value is in 0-23."""
    counts = raw_readings(spark, tables_dir).groupBy("hour").agg(F.count(F.lit(1)).alias("rows"))
    valid = F.coalesce(F.col("hour").between(0, 23), F.lit(False))
    return counts.select("hour", valid.alias("valid"), "rows")


def nonfinite_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN, +inf, -inf and NULL counts per measure, and NULLs once they are converted."""
    raw = raw_readings(spark, tables_dir)
    aggs = []
    for name in MEASURES:
        c = F.col(name)
        floating = dict(raw.dtypes)[name] in ("double", "float")
        zero = F.lit(0).cast("bigint")
        aggs += [
            F.count_if(F.isnan(c)).alias(f"{name}__nan") if floating else zero.alias(f"{name}__nan"),
            F.count_if(c == F.lit(float("inf"))).alias(f"{name}__pos") if floating else zero.alias(f"{name}__pos"),
            F.count_if(c == F.lit(float("-inf"))).alias(f"{name}__neg") if floating else zero.alias(f"{name}__neg"),
            F.count_if(c.isNull()).alias(f"{name}__null"),
        ]
    row = raw.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__nan`, `{n}__pos`, `{n}__neg`, `{n}__null`" for n in MEASURES)
    out = row.selectExpr(
        f"stack({len(MEASURES)}, {stack}) as (column, nan_count, posinf_count, neginf_count, null_before)")
    return out.withColumn(
        "null_after", F.col("null_before") + F.col("nan_count") + F.col("posinf_count") + F.col("neginf_count"))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stripped date texts that parse, with their date, month and weekday."""
    raw = raw_readings(spark, tables_dir)
    counts = raw.groupBy(strip_space("date").alias("date_text")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = counts.withColumn("date", parse_day_first("date_text", strip=False)).filter(F.col("date").isNotNull())
    return parsed.select("date_text", "date", month_of("date").alias("month"),
                         day_of_week("date").alias("day_of_week"), "rows")


def occurrence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 rain and snow flags per distinct reading; missing amounts are not positive."""
    raw = raw_readings(spark, tables_dir)
    flags = raw.select(
        "reading_id",
        F.when(finite_or_null(raw, "rainfall") > 0, 1).otherwise(0).alias("rain_binary"),
        F.when(finite_or_null(raw, "snowfall") > 0, 1).otherwise(0).alias("snow_binary"))
    # Rows with the same reading_id are copies, so any of them gives the flags.
    return flags.groupBy("reading_id").agg(F.max("rain_binary").alias("rain_binary"),
                                           F.max("snow_binary").alias("snow_binary"))


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw table: position, SQL type, row count and non-missing count."""
    raw = raw_readings(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, dtype in raw.dtypes:
        c = F.col(f"`{name}`")
        present = c.isNotNull() & ~F.isnan(c) if dtype in ("double", "float") else c.isNotNull()
        aggs.append(F.count_if(present).alias(name))
    row = raw.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{n}', '{t}', `{n}`" for i, (n, t) in enumerate(raw.dtypes))
    out = row.selectExpr(f"stack({len(raw.dtypes)}, {stack}) as (position, column, data_type, non_null)",
                         "__rows as rows")
    return out.select(F.col("position").cast("int"), "column", "data_type", "rows", "non_null")


def load_cleaned_with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned table without its calendar columns, then read it back with
    schema repair, which derives ``month`` and ``day_of_week`` again."""
    path = f"{run_dir(spark, 'cleaned-without-calendar')}/cleaned"
    stored = cleaned(spark, tables_dir).drop("month", "day_of_week")
    write_table(stored, path)
    return load_cleaned(spark, path).select(*CLEAN_COLUMNS)
