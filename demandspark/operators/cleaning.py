"""Cleaning and validation of raw hourly readings.

Raw readings arrive with text dates, padded category texts, NaN and infinite
measures, out-of-range hours, negative counts, repeated deliveries and later
corrections.  Cleaning turns them into one typed row per (station, day, hour)
and sends every rejected row to a quarantine with the first rule it failed.

Rules, in the order they are checked:

1. ``date``             the date text is not a real day/month/four-digit-year date
2. ``hour``             the hour is NULL or outside 0-23
3. ``negative_target``  the count is negative
4. ``missing_value``    the count or a weather measure is NULL, NaN or infinite

A -infinity count becomes NULL first, so it is missing rather than negative.
Cleaning never imputes: a row is kept whole or quarantined whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from demandspark.functions.dates import day_of_week, month_of, parse_day_first
from demandspark.functions.numeric import finite_or_null, is_missing
from demandspark.functions.text import strip_space
from demandspark.operators.dedupe import latest_per_key
from demandspark.schema import CATEGORICAL, CLEAN_COLUMNS, INTEGER_MEASURES, KEY, MEASURES, WEATHER

RULES = ("date", "hour", "negative_target", "missing_value")
STRICT_RULES = ("date", "hour", "negative_target") + MEASURES


class ValidationError(ValueError):
    """Raised by strict validation; ``rule`` names the first failing rule."""

    def __init__(self, rule: str, violations: int):
        super().__init__(f"validation failed: rule '{rule}' has {violations} violating rows")
        self.rule = rule
        self.violations = violations


def parsed_date(df: DataFrame) -> Column:
    """The ``date`` column as a date: text is parsed day first and strictly."""
    dtype = df.schema["date"].dataType
    if isinstance(dtype, StringType):
        return parse_day_first("date")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date("date")
    if isinstance(dtype, DateType):
        return F.col("date")
    raise TypeError(f"date column has unsupported type {dtype.simpleString()}")


def _hour_value(df: DataFrame) -> Column:
    dtype = df.schema["hour"].dataType
    if isinstance(dtype, NumericType):
        return F.col("hour").cast("double")
    return strip_space("hour").try_cast("double")


def typed_readings(df: DataFrame) -> DataFrame:
    """Add the typed and normalised columns and the first failed rule.

    Adds ``_date`` (date), ``_hour`` (smallint, truncated), ``_rule`` (NULL when the
    row is valid), replaces the measures by their finite values or NULL, and strips
    the category texts.  Nothing is filtered.
    """
    hour = _hour_value(df)
    trunc = F.when(hour.isNotNull() & ~F.isnan(hour), F.when(hour >= 0, F.floor(hour)).otherwise(F.ceil(hour)))
    measures = {}
    for name in MEASURES:
        c = finite_or_null(df, name)
        measures[name] = c.cast("bigint") if name in INTEGER_MEASURES else c.cast("double")
    cats = {name: strip_space(name) for name in CATEGORICAL}
    out = df.withColumns({**measures, **cats, "_date": parsed_date(df), "_hour_t": trunc})
    weather_missing = F.lit(False)
    for name in WEATHER:
        weather_missing = weather_missing | F.col(name).isNull()
    rule = (
        F.when(F.col("_date").isNull(), F.lit("date"))
        .when(F.col("_hour_t").isNull() | ~F.col("_hour_t").between(0, 23), F.lit("hour"))
        .when(F.col("rented_bike_count") < 0, F.lit("negative_target"))
        .when(F.col("rented_bike_count").isNull() | weather_missing, F.lit("missing_value"))
    )
    return out.withColumns({
        "_rule": rule,
        "_hour": F.when(F.col("_hour_t").between(0, 23), F.col("_hour_t")).cast("smallint"),
    }).drop("_hour_t")


def _clean_projection(typed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return typed.select(*extra,
        "station_id", "city_code",
        F.col("_date").alias("date"), F.col("_hour").alias("hour"),
        *MEASURES, *CATEGORICAL,
        month_of("_date").alias("month"),
        day_of_week("_date").alias("day_of_week"),
        F.when(F.col("rainfall") > 0, 1).otherwise(0).alias("rain_binary"),
        F.when(F.col("snowfall") > 0, 1).otherwise(0).alias("snow_binary"),
        "reading_id", "ingested_at",
    )


@dataclass
class CleanResult:
    """Cleaned rows, quarantined rows and violation counts of one cleaning run."""

    clean: DataFrame
    quarantine: DataFrame
    violations: DataFrame


def clean_readings(raw: DataFrame) -> CleanResult:
    """Clean raw readings into one row per (station_id, date, hour).

    Among valid rows the one with the greatest ``ingested_at``, then the greatest
    ``reading_id``, wins; exact repeats collapse.  Non-functioning rows stay.
    All three outputs are lazy; ``violations`` has one row per rule, zeros included.
    """
    typed = typed_readings(raw)
    valid = _clean_projection(typed.filter(F.col("_rule").isNull()))
    clean = latest_per_key(valid, KEY, ("ingested_at", "reading_id"), together=("date", "hour")).select(*CLEAN_COLUMNS)
    quarantine = typed.filter(F.col("_rule").isNotNull()).select(
        *[c for c in raw.columns], F.col("_rule").alias("rule"))
    violations = rule_counts(typed)
    return CleanResult(clean, quarantine, violations)


def valid_readings(raw: DataFrame) -> DataFrame:
    """All valid rows in their cleaned form, corrections and repeats included."""
    return _clean_projection(typed_readings(raw).filter(F.col("_rule").isNull()))


def clean_lines(typed: DataFrame, order: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid typed rows reduced to the latest per key by ``order`` (which may use ``extra``)."""
    valid = _clean_projection(typed.filter(F.col("_rule").isNull()), extra)
    return latest_per_key(valid, KEY, order, together=("date", "hour")).select(*CLEAN_COLUMNS)


def cleaned_readings(raw: DataFrame) -> DataFrame:
    """Only the cleaned rows of :func:`clean_readings`."""
    return clean_readings(raw).clean


def rule_counts(typed: DataFrame) -> DataFrame:
    """Rows failing each rule first, one row per rule (zero counts included)."""
    spark = typed.sparkSession
    counts = typed.groupBy("_rule").count()
    rules = spark.createDataFrame([(r, i + 1) for i, r in enumerate(RULES)], "rule string, rule_order int")
    return (rules.join(counts, rules["rule"] == counts["_rule"], "left")
            .select("rule", "rule_order", F.coalesce("count", F.lit(0)).alias("violations")))


def strict_violations(raw: DataFrame) -> DataFrame:
    """Violations per strict rule, each counted over all rows independently.

    Rules: ``date``, ``hour``, ``negative_target`` and one per measure (NULL, NaN
    or infinite).  All counts come from one aggregation over the table.
    """
    hour = _hour_value(raw)
    checks = {
        "date": parsed_date(raw).isNull(),
        "hour": hour.isNull() | F.isnan(hour) | ~((hour > -1) & (hour < 24)),
        "negative_target": F.col("rented_bike_count") < 0,
    }
    for name in MEASURES:
        checks[name] = is_missing(raw, name)
    row = raw.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    total = sum((F.col(f"`{name}`") for name in checks), F.lit(0))
    stack = ", ".join(f"'{name}', {i + 1}, `{name}`" for i, name in enumerate(checks))
    out = row.withColumn("_total", total).selectExpr(
        f"stack({len(checks)}, {stack}) as (rule, rule_order, violations)", "_total = 0 as passed")
    return out.withColumn("rule_order", F.col("rule_order").cast("int"))


def raise_first_violation(report_rows: list) -> None:
    """Raise :class:`ValidationError` for the first rule (by order) with violations."""
    for row in sorted(report_rows, key=lambda r: r["rule_order"]):
        if row["violations"] > 0:
            raise ValidationError(row["rule"], row["violations"])
