import datetime as dt

import pytest

from demandspark.operators.cleaning import (ValidationError, clean_readings, cleaned_readings, raise_first_violation,
                                            strict_violations)

RAW = ("reading_id bigint, station_id bigint, city_code string, date string, hour bigint, "
       "rented_bike_count bigint, temperature double, humidity bigint, wind_speed double, visibility bigint, "
       "dew_point_temp double, solar_radiation double, rainfall double, snowfall double, seasons string, "
       "holiday string, functioning_day string, ingested_at timestamp")
T0 = dt.datetime(2024, 1, 1, 12, 0)


def row(rid, date="01/12/2017", hour=5, count=10, temp=1.0, rain=0.0, snow=0.0, seasons="Winter",
        holiday="No Holiday", fday="Yes", station=1, at=T0):
    return (rid, station, "C01", date, hour, count, temp, 50, 1.5, 2000, -3.0, 0.0, rain, snow,
            seasons, holiday, fday, at)


def test_rules_and_dedupe(spark):
    # made-up readings: one of each kind of defect, plus a repeat and a correction
    rows = [
        row(1), row(1),                                        # exact repeat
        row(2, hour=6, count=3), row(3, hour=6, count=4, at=T0 + dt.timedelta(days=2)),  # correction wins
        row(4, date="31/02/2018"), row(5, date="2024-01-05"), row(6, date=""),
        row(7, hour=24), row(8, hour=-1), row(9, hour=None),
        row(10, count=-1), row(11, count=None), row(12, temp=float("nan")), row(13, temp=float("inf")),
        row(14, date=" 1/2/2018 ", hour=7, seasons="\t Winter ", holiday=" No Holiday", fday="Yes "),
        row(15, hour=8, rain=0.2, snow=float("nan")),
    ]
    result = clean_readings(spark.createDataFrame(rows, RAW))
    clean = {(r["date"], r["hour"]): r for r in result.clean.collect()}
    assert set(clean) == {(dt.date(2017, 12, 1), 5), (dt.date(2017, 12, 1), 6), (dt.date(2018, 2, 1), 7)}
    assert clean[(dt.date(2017, 12, 1), 6)]["rented_bike_count"] == 4
    r7 = clean[(dt.date(2018, 2, 1), 7)]
    assert (r7["seasons"], r7["holiday"], r7["functioning_day"]) == ("Winter", "No Holiday", "Yes")
    first = clean[(dt.date(2017, 12, 1), 5)]
    assert first["month"] == 12 and first["day_of_week"] == 4 and first["rain_binary"] == 0
    rules = {r["reading_id"]: r["rule"] for r in result.quarantine.collect()}
    assert rules == {4: "date", 5: "date", 6: "date", 7: "hour", 8: "hour", 9: "hour",
                     10: "negative_target", 11: "missing_value", 12: "missing_value", 13: "missing_value",
                     15: "missing_value"}
    counts = {r["rule"]: r["violations"] for r in result.violations.collect()}
    assert counts == {"date": 3, "hour": 3, "negative_target": 1, "missing_value": 4}


def test_strict_report_raises_first_rule(spark):
    rows = [row(1), row(2, hour=24), row(3, temp=float("-inf"))]
    report = strict_violations(spark.createDataFrame(rows, RAW)).collect()
    by_rule = {r["rule"]: r["violations"] for r in report}
    assert by_rule["hour"] == 1 and by_rule["temperature"] == 1 and by_rule["date"] == 0
    assert not report[0]["passed"]
    with pytest.raises(ValidationError) as err:
        raise_first_violation(report)
    assert err.value.rule == "hour"


def test_readings_are_shuffled_before_they_are_sorted(spark, small_dir):
    plan = cleaned_readings(spark.read.parquet(f"{small_dir}/bike_hours.parquet"))._jdf.queryExecution().sparkPlan().toString()
    assert 0 < plan.rfind("max_by") < plan.rfind("Exchange")       # the plan is printed from its result down to the files
