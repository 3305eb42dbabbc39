"""Daily weather observations at one station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.sources.stations import RejectedLoad

# Marker the weather archive writes for a missing measurement.
MISSING = -9999.0

WEATHER_COLUMNS = (
    "station_id", "station_name", "date", "precipitation", "snow_depth", "snowfall",
    "max_temperature", "min_temperature", "average_wind_speed",
)


def weather_load(observations: DataFrame) -> DataFrame:
    """The weather table: columns by name, the wind-speed marker nulled.

    Only wind speed has its -9999 marker turned into NULL; a -9999 in any
    other column is kept as recorded. A repeated date rejects the load.
    """
    dup = (
        observations.groupBy("date").count().filter(F.col("count") > 1).limit(1).count()
    )
    if dup:
        raise RejectedLoad("weather rejected: a date appears more than once")
    return observations.select(
        *[
            F.when(F.col(c) != MISSING, F.col(c)).alias(c) if c == "average_wind_speed"
            else F.col(c)
            for c in WEATHER_COLUMNS
        ]
    )


def export_weather(daily: DataFrame, dest: str) -> None:
    """Write a daily table as one headed CSV, ordered by date.

    The table has one row per day, so a single output file stays small.
    """
    daily.orderBy("date").coalesce(1).write.mode("overwrite").option("header", True).csv(dest)
