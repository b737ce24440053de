import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F
from demandspark.schema import  RAW_HEADERS
from demandspark.streaming.late import closed_and_final_totals
from demandspark.streaming.readings import city_hour_totals

HEADER = ",".join(RAW_HEADERS)
T0 = dt.datetime(2024, 3, 1)


def _file(file_id, lines, header=HEADER, at=T0, eol="\n"):
    text = eol.join([header, *lines]) + eol
    return (file_id, 7, f"export_{file_id}.csv", at, bytearray(text.encode("latin-1")))


def _line(date="01/03/2024", count=3, hour=0, temp="1.5", extra=None):
    fields = [date, str(count), str(hour), temp, "50", "2.0", "2000", "-3.0", "0.00", "0.0", "0.0", "Spring",
              "No Holiday", "Yes"]
    return ",".join(fields + ([extra] if extra is not None else []))


def test_late_readings_change_only_the_final_total(spark):
    columns = "station_id long, date date, hour smallint, city_code string, rented_bike_count long, ingested_at timestamp, reading_id long, late boolean, late_id long"
    day, key = dt.date(2024, 3, 1), (dt.date(2024, 3, 1), 5, "A")
    rows = [(1, *key, 10, T0, 1, False, 0), (1, *key, 12, T0 + dt.timedelta(days=3), 2, True, 2),
            (2, *key, 7, T0 + dt.timedelta(days=4), 3, True, 3)]
    got = closed_and_final_totals(spark.createDataFrame(rows, columns)).collect()
    assert list(map(tuple, got)) == [("A", day, 5, 10, 19, 9, 2)]


def test_city_totals_count_stations_without_repeating_rows(spark):
    rows = spark.createDataFrame([(1, "C1", 5, 3, "Yes"), (2, "C1", 5, 4, "No"), (3, "C1", 6, 1, "Yes")],
                                 "station_id long, city_code string, hour int, rented_bike_count long, functioning_day string")
    totals = city_hour_totals(rows.withColumn("date", F.lit(dt.date(2024, 1, 1))))
    assert sorted(tuple(r)[2:] for r in totals.collect()) == [(5, 7, 2, 1), (6, 1, 1, 1)]
    assert "Expand" not in totals._jdf.queryExecution().optimizedPlan().toString()
