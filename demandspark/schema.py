"""Column names and roles shared by all jobs.

The raw readings table uses the cleaned header names below; the CSV deliveries
carry the original headers, mapped to the same names by ``RAW_HEADERS``.
"""

from __future__ import annotations

# The fourteen required CSV headers of a delivery, in file order, and the column
# name each one becomes after cleaning.
RAW_HEADERS: dict[str, str] = {
    "Date": "date",
    "Rented Bike Count": "rented_bike_count",
    "Hour": "hour",
    "Temperature(°C)": "temperature",
    "Humidity(%)": "humidity",
    "Wind speed (m/s)": "wind_speed",
    "Visibility (10m)": "visibility",
    "Dew point temperature(°C)": "dew_point_temp",
    "Solar Radiation (MJ/m2)": "solar_radiation",
    "Rainfall(mm)": "rainfall",
    "Snowfall (cm)": "snowfall",
    "Seasons": "seasons",
    "Holiday": "holiday",
    "Functioning Day": "functioning_day",
}

TARGET = "rented_bike_count"
KEY = ("station_id", "date", "hour")

# Weather measures, in table order.
WEATHER = (
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "dew_point_temp",
    "solar_radiation",
    "rainfall",
    "snowfall",
)
# The target and the weather measures: the columns where NaN and infinity mean "missing".
MEASURES = (TARGET,) + WEATHER
INTEGER_MEASURES = frozenset({"rented_bike_count", "humidity", "visibility"})
CATEGORICAL = ("seasons", "holiday", "functioning_day")

# Continuous model inputs, in design-matrix order.
NUMERIC_FEATURES = (
    "dew_point_temp",
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "solar_radiation",
)
CYCLICAL_PERIODS: dict[str, float] = {"hour": 24.0, "month": 12.0, "day_of_week": 7.0}
BINARY_FEATURES = ("rain_binary", "snow_binary", "holiday")
DROP_COLUMNS = ("date", "sample", "functioning_day", "seasons", "rainfall", "snowfall")
# Raw model inputs before encoding (the columns permutation importance shuffles).
MODEL_INPUTS = (
    "hour",
    "month",
    "day_of_week",
    "dew_point_temp",
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "solar_radiation",
    "rain_binary",
    "snow_binary",
    "holiday",
)

# Numeric columns of the cleaned table, target first, in the order profiles report them.
CLEAN_NUMERIC = (
    "rented_bike_count",
    "hour",
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "dew_point_temp",
    "solar_radiation",
    "rainfall",
    "snowfall",
    "month",
    "day_of_week",
    "rain_binary",
    "snow_binary",
)

CLEAN_COLUMNS = (
    "station_id",
    "city_code",
    "date",
    "hour",
    "rented_bike_count",
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "dew_point_temp",
    "solar_radiation",
    "rainfall",
    "snowfall",
    "seasons",
    "holiday",
    "functioning_day",
    "month",
    "day_of_week",
    "rain_binary",
    "snow_binary",
    "reading_id",
    "ingested_at",
)
