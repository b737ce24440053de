"""Data-quality audits and coverage reports over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandspark.functions.text import squeeze_spaces
from demandspark.operators.cleaning import typed_readings
from demandspark.plans.common import cleaned, raw_readings
from demandspark.schema import TARGET, WEATHER
from demandspark.sources.tables import read_table


def _slot(date_col: str = "date", hour_col: str = "hour"):
    """Hours since 1970-01-01 00:00 of (date, hour), with the date read as UTC wall time."""
    return F.unix_date(F.col(date_col)).cast("bigint") * 24 + F.col(hour_col).cast("bigint")


def _slot_timestamp(slot_col: str):
    """The slot number back as a timestamp without time zone (date + hour)."""
    slot = F.col(slot_col)
    day = F.date_from_unix_date(F.floor(slot / 24).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=(slot % 24).cast("int"))


def daily_city_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals, coverage and weather extremes per city and day."""
    v = cleaned(spark, tables_dir)
    return v.groupBy("city_code", "date").agg(
        F.sum(TARGET).alias("total"), F.count_distinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("station_hours"),
        F.bool_or(F.col("functioning_day") == "Yes").alias("functioning"),
        F.bool_or(F.col("holiday") == "Holiday").alias("holiday"),
        F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature"),
        F.count_if(F.col("rain_binary") == 1).alias("rain_hours"))


def station_demand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand per registered station, stations without valid readings included."""
    per_station = cleaned(spark, tables_dir).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("hours"), F.sum(TARGET).alias("total"), F.avg(TARGET).alias("mean_count"),
        F.try_divide(F.count_if((F.col("functioning_day") == "Yes") & (F.col(TARGET) == 0)).cast("double"),
                     F.count_if(F.col("functioning_day") == "Yes")).alias("zero_share"))
    stations = read_table(spark, tables_dir, "stations").select("station_id", "station_name", "city_code")
    return stations.join(per_station, "station_id", "left").select(
        "station_id", squeeze_spaces("station_name").alias("station_name"), "city_code",
        F.coalesce("hours", F.lit(0)).alias("hours"), F.coalesce("total", F.lit(0)).alias("total"),
        "mean_count", "zero_share")


def holiday_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged as holiday against each city's calendar, and disagreements."""
    v = cleaned(spark, tables_dir)
    calendar = (read_table(spark, tables_dir, "city_holidays")
                .select("city_code", F.col("holiday_date").alias("date")).distinct()
                .withColumn("_cal", F.lit(True)))
    tagged = v.join(calendar, ["city_code", "date"], "left").withColumn("_cal", F.coalesce("_cal", F.lit(False)))
    flagged = F.col("holiday") == "Holiday"
    return tagged.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(flagged).alias("flagged"),
        F.count_if(F.col("_cal")).alias("calendar"), F.count_if(flagged != F.col("_cal")).alias("mismatches"))


def missing_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: first and last slot, expected, present and missing slots, longest gap.

    Gaps come from a window per station ordered by slot; a station has at most one
    row per hour, so a window partition is bounded by the length of its series.
    """
    v = cleaned(spark, tables_dir).select("station_id", _slot().alias("slot"))
    prev = F.lag("slot").over(Window.partitionBy("station_id").orderBy("slot"))
    gaps = v.withColumn("_gap", F.col("slot") - prev - 1)
    agg = gaps.groupBy("station_id").agg(
        F.min("slot").alias("_first"), F.max("slot").alias("_last"), F.count(F.lit(1)).alias("present"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"))
    expected = F.col("_last") - F.col("_first") + 1
    return agg.select(
        "station_id", _slot_timestamp("_first").alias("first_slot"),
        _slot_timestamp("_last").alias("last_slot"),
        expected.alias("expected"), "present", (expected - F.col("present")).alias("missing"),
        F.col("longest_gap").cast("bigint").alias("longest_gap"))


def _valid_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw rows (cleaning rules), one per distinct reading_id."""
    typed = typed_readings(raw_readings(spark, tables_dir)).filter(F.col("_rule").isNull())
    return typed.dropDuplicates(["reading_id"])


def correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys corrected by later readings per station, and the largest change of count."""
    valid = _valid_distinct(spark, tables_dir)
    order = F.struct("ingested_at", "reading_id")
    per_key = valid.groupBy("station_id", "_date", "_hour").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct(TARGET).alias("values"),
        F.abs(F.max_by(TARGET, order) - F.min_by(TARGET, order)).alias("change"))
    return per_key.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("readings") > 1).alias("corrected_keys"),
        F.count_if(F.col("values") > 1).alias("changed_keys"),
        F.coalesce(F.max("change"), F.lit(0)).cast("bigint").alias("max_abs_change"))


def station_activity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dated outside the station's service period, and stations not registered."""
    v = cleaned(spark, tables_dir)
    stations = read_table(spark, tables_dir, "stations").select(
        "station_id", "opened_on", "closed_on", F.lit(True).alias("_known"))
    j = v.join(stations, "station_id", "left")
    known = F.coalesce(F.max("_known"), F.lit(False))
    return j.groupBy("station_id").agg(
        known.alias("known"), F.count(F.lit(1)).alias("rows"),
        F.when(known, F.count_if(F.col("date") < F.col("opened_on"))).alias("before_open"),
        F.when(known, F.count_if(F.col("closed_on").isNotNull() & (F.col("date") > F.col("closed_on"))))
        .alias("after_close"))


def nonfunctioning_zero_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, non-functioning rows that carry rentals, and the zero share otherwise."""
    v = cleaned(spark, tables_dir)
    off = F.col("functioning_day") == "No"
    on = F.col("functioning_day") == "Yes"
    return v.groupBy("city_code").agg(
        F.count_if(off).alias("nonfunctioning_rows"),
        F.count_if(off & (F.col(TARGET) > 0)).alias("nonzero_nonfunctioning"),
        F.count_distinct(F.when(off, F.col("date"))).alias("nonfunctioning_days"),
        F.try_divide(F.count_if(on & (F.col(TARGET) == 0)).cast("double"), F.count_if(on))
        .alias("zero_share_functioning"))


def weather_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-hours reported by several stations and those whose weather disagrees."""
    v = cleaned(spark, tables_dir)
    per_hour = v.groupBy("city_code", "date", "hour").agg(
        F.count_distinct("station_id").alias("_stations"),
        F.count_distinct(F.struct(*WEATHER)).alias("_tuples"))
    return per_hour.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("city_hours"), F.count_if(F.col("_stations") >= 2).alias("shared_hours"),
        F.count_if(F.col("_tuples") > 1).alias("inconsistent_hours"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late valid readings arrive after the end of their hour, per city."""
    valid = _valid_distinct(spark, tables_dir)
    hour_end = (_slot("_date", "_hour") + 1) * 3600
    late = (F.unix_micros("ingested_at") - hour_end * 1_000_000) / F.lit(3.6e9)
    lat = valid.select("city_code", late.alias("lateness"))
    return lat.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("lateness") > 24).alias("late_1d"),
        (F.count_if(F.col("lateness") > 24) / F.count(F.lit(1))).alias("share_late_1d"),
        F.max("lateness").alias("max_lateness_hours"))
