"""Hourly forecast of the trips that start at each station, for planning where bikes will be needed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.calendar import hour_start
from spokewise.sources.tables import bounded_broadcast

# Days forecast, and days of history: whole weeks, so every weekday counts equally often.
AHEAD, HISTORY = 28, 364
# The history's hours of each kind, weekday and weekend, for one hour of the day.
WEEKDAYS, WEEKEND_DAYS = HISTORY * 5 // 7, HISTORY * 2 // 7
# A station's own daily rhythm counts as much as the city's once it has this many trips in a kind of hour.
OWN_RHYTHM = 10.0


def _kind(hour: F.Column) -> list[F.Column]:
    return [(F.weekday(hour) >= 5).alias("weekend"), F.hour(hour).alias("hour_of_day")]


def _season(daily: dict, start) -> float:
    """Expected level of the coming weeks as a multiple of the last year's average.

    Last year's change from the preceding weeks to these is applied to the
    latest weeks. The geometric mean with 1 tempers it, as all of these are noisy.
    """
    def total(days_before: int) -> int:
        return sum(daily.get(start - timedelta(days=days_before - i), 0) for i in range(AHEAD))

    latest, then, before = total(AHEAD), total(HISTORY), total(HISTORY + AHEAD)
    average = sum(n for day, n in daily.items() if day >= start - timedelta(days=HISTORY)) * AHEAD / HISTORY
    if not (latest and then and before and average):
        return 1.0
    return (latest * then / before / average) ** 0.5


def station_hour_forecast(trips: DataFrame) -> DataFrame:
    """``trips`` and ``predicted`` trips per station and hour of the last ``AHEAD`` days with data.

    Only earlier trips are used for the prediction, so the two columns show how
    well the forecast does. Stations with a trip in the ``HISTORY`` days before
    get a row for every hour. A station's trips are spread over the day as the
    whole city's are, on weekdays and weekends apart, and the more trips it has
    the more its own rhythm counts. No trips give no rows.
    """
    known = trips.filter(F.col("start_time").isNotNull()).select(F.col("start_station_id").alias("station_id"), "start_time")
    last = known.agg(F.to_date(F.max("start_time"))).first()[0]
    if last is None:
        return known.select(
            "station_id", F.col("start_time").alias("hour"), F.lit(0).cast("bigint").alias("trips"), F.lit(0.0).alias("predicted")
        ).limit(0)
    start = last - timedelta(days=AHEAD - 1)

    def between(first, end):
        return known.filter((F.col("start_time") >= F.lit(str(first)).cast("timestamp_ntz")) & (F.col("start_time") < F.lit(str(end)).cast("timestamp_ntz")))

    days = between(start - timedelta(days=HISTORY + AHEAD), start).groupBy(F.to_date("start_time").alias("day")).count()
    season = _season({r["day"]: r["count"] for r in days.collect()}, start)

    # One row per station and kind of hour: small beside the trips, and the start of all that follows.
    own = between(start - timedelta(days=HISTORY), start).groupBy("station_id", *_kind(F.col("start_time"))).agg(F.count(F.lit(1)).alias("own"))
    city = own.groupBy("weekend", "hour_of_day").agg(F.sum("own").alias("n")).collect()
    seen = {(r["weekend"], r["hour_of_day"]): r["n"] for r in city}
    # One trip is added to each kind of hour, so that none is thought impossible.
    everything = sum(seen.values()) + 48
    shares = F.array(*[F.lit((seen.get((weekend, h), 0) + 1) / everything) for weekend in (False, True) for h in range(24)])

    stations = own.groupBy("station_id").agg(F.sum("own").alias("total"))
    hours = stations.withColumn(
        "hour", F.explode(F.expr(f"sequence(timestamp_ntz'{start} 00:00:00', timestamp_ntz'{last} 23:00:00', interval 1 hour)"))
    ).select("station_id", "total", "hour", *_kind(F.col("hour")))
    actual = between(start, last + timedelta(days=1)).groupBy("station_id", hour_start(F.col("start_time")).alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    expected = F.col("total") * F.get(shares, F.col("hour_of_day") + F.when(F.col("weekend"), 24).otherwise(0))
    rhythm = (OWN_RHYTHM + F.coalesce("own", F.lit(0))) / (OWN_RHYTHM + expected)
    return (
        hours.join(bounded_broadcast(own), ["station_id", "weekend", "hour_of_day"], "left")
        .join(actual, ["station_id", "hour"], "left")
        .select(
            "station_id", "hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
            (season * expected * rhythm / F.when(F.col("weekend"), WEEKEND_DAYS).otherwise(WEEKDAYS)).alias("predicted"),
        )
    )
