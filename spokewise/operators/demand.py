"""Demand and flow tables: origin-destination counts, hourly and daily profiles.

Counts aggregate before any join (partial aggregation runs map-side, so a
station holding a large share of trips costs one row per task, not a hot
shuffle partition). Station attributes are joined afterwards, onto the much
smaller pair tables, with a size-checked broadcast of the stations table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.calendar import (
    day_name,
    is_rush_hour,
    is_weekday,
    month_start,
    since,
    wall_micros,
    with_calendar,
)
from spokewise.functions.quantiles import grouped_quantiles
from spokewise.operators.spatial import containing_polygon
from spokewise.sources.tables import bounded_broadcast, cut_lineage

WEATHER_MEASURES = (
    "precipitation", "snow_depth", "snowfall", "max_temperature", "min_temperature",
    "average_wind_speed",
)


def pair_counts(trips: DataFrame, first_day: str | None = None, rush_hour: bool = False) -> DataFrame:
    """Trips per directed (start, end) station pair; round trips included."""
    if first_day:
        trips = trips.filter(since(F.col("start_time"), first_day))
    if rush_hour:
        trips = trips.filter(is_rush_hour(F.col("start_time")))
    return trips.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("count"))


def _ends(pairs: DataFrame, stations: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Join station attributes onto both ends of a pair table (inner on both)."""
    st = bounded_broadcast(stations.select("normalized_id", *cols))
    s = st.select([F.col("normalized_id").alias("start_station_id")] + [F.col(c).alias(f"start_{c}") for c in cols])
    e = st.select([F.col("normalized_id").alias("end_station_id")] + [F.col(c).alias(f"end_{c}") for c in cols])
    return pairs.join(s, "start_station_id").join(e, "end_station_id")


def ranked_pairs(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Pairs with names and neighbourhoods of both stations, most trips first."""
    return (
        _ends(pairs, stations, ("name", "ntaname"))
        .select(
            "start_station_id", "end_station_id", "count", "start_name", "end_name",
            "start_ntaname", "end_ntaname",
        )
        .orderBy(F.desc("count"))
    )


def neighbourhood_flows(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip totals per directed pair of start and end neighbourhoods."""
    return (
        _ends(pairs, stations, ("ntaname",))
        .groupBy("start_ntaname", "end_ntaname")
        .agg(F.sum("count").alias("total"))
        .orderBy(F.desc("total"))
    )


def weekday_hourly_pair_counts(trips: DataFrame, first_day: str) -> DataFrame:
    """Weekday trips per (date, start hour, start station, end station)."""
    t = F.col("start_time")
    return (
        trips.filter(since(t, first_day) & is_weekday(F.to_date(t)))
        .groupBy(
            F.to_date(t).alias("date"), F.hour(t).alias("hour"), "start_station_id", "end_station_id"
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def borough_hourly_flows(hourly: DataFrame, stations: DataFrame, core: str = "Manhattan") -> DataFrame:
    """Weekday trips by hour between the core borough and the outer boroughs.

    ``number_of_days`` counts only days on which the group had a trip.
    """
    def boro(c):
        return F.when(F.col(c) == core, F.lit(core)).otherwise(F.lit("Outer Boroughs"))

    return (
        _ends(hourly, stations, ("boroname",))
        .groupBy("hour", boro("start_boroname").alias("start_boro"), boro("end_boroname").alias("end_boro"))
        .agg(F.sum("trips").alias("total"), F.countDistinct("date").alias("number_of_days"))
        .withColumn("avg", F.col("total") / F.col("number_of_days"))
        .withColumn("name", F.concat_ws(" to ", "start_boro", "end_boro"))
    )


def cross_borough_flows(flows: DataFrame) -> DataFrame:
    """Those of the borough flows that lead from one class of boroughs to the other."""
    return flows.filter(F.col("start_boro") != F.col("end_boro"))


def neighbourhood_ridership(docked: DataFrame, dockless: DataFrame, stations: DataFrame, tracts: DataFrame) -> DataFrame:
    """Trips that start and end in each neighbourhood per month, docked and dockless ones together.

    A docked trip's end lies where its station does, a dockless one's in the
    tract that holds its coordinates; an end without station, coordinates or
    tract counts under a null neighbourhood. Trips are added up by month and
    place before any join, and each place is looked up once.
    """
    def ends(trips: DataFrame, *names: str) -> DataFrame:
        """Starts and ends per month and place."""
        sides = [
            F.struct(*(F.col(f"{side}_{n}").alias(n) for n in names), *(F.lit(int(side == s)).cast("long").alias(f"{s}s") for s in ("start", "end")))
            for side in ("start", "end")
        ]
        return trips.select(month_start(F.col("start_time")).alias("month"), F.inline(F.array(*sides))).groupBy("month", *names).agg(
            F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
        )

    known = stations.select(F.col("normalized_id").alias("station_id"), "ntaname")
    at_stations = ends(docked, "station_id").join(bounded_broadcast(known), "station_id", "left").select(
        "month", "ntaname", "starts", "ends", F.lit(0).alias("dockless_starts"), F.lit(0).alias("dockless_ends")
    )
    spots = cut_lineage(ends(dockless, "longitude", "latitude").withColumn("place", F.struct("longitude", "latitude")))
    places = spots.select("place", *(F.col(f"place.{c}").cast("double").alias(c) for c in ("longitude", "latitude"))).dropDuplicates(["place"])
    found = containing_polygon(places, "place", "longitude", "latitude", tracts).join(tracts.select("gid", "ntaname"), "gid").drop("gid")
    free = spots.join(found, "place", "left").select(
        "month", "ntaname", "starts", "ends", F.col("starts").alias("dockless_starts"), F.col("ends").alias("dockless_ends")
    )
    counts = ("starts", "ends", "dockless_starts", "dockless_ends")
    return at_stations.unionByName(free).groupBy("month", "ntaname").agg(*(F.sum(c).alias(c) for c in counts))


def taxi_zone_travel_times(trips: DataFrame, stations: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Trips and quartiles of their duration between taxi zones, by weekday or weekend and start hour.

    Zones are named by the number that taxi records use. Trips without a
    duration, or with an end outside every zone, are left out.
    """
    zones = stations.join(taxi_zones.select(F.col("gid").alias("taxi_zone_gid"), "locationid"), "taxi_zone_gid")
    riding = (wall_micros(F.col("stop_time")) - wall_micros(F.col("start_time"))) / 1_000_000
    t = F.col("start_time")
    rides = trips.select(
        "start_station_id", "end_station_id", is_weekday(F.to_date(t)).alias("weekday"), F.hour(t).alias("hour"),
        F.coalesce(F.col("trip_duration"), riding).alias("duration"),
    ).filter(F.col("duration").isNotNull())
    for side in ("start", "end"):
        known = zones.select(F.col("normalized_id").alias(f"{side}_station_id"), F.col("locationid").cast("int").alias(f"{side}_locationid"))
        rides = rides.join(bounded_broadcast(known), f"{side}_station_id")
    keys = ["start_locationid", "end_locationid", "weekday", "hour"]
    return grouped_quantiles(rides, keys, "duration", {"p25": 0.25, "median": 0.5, "p75": 0.75}, "trips")


def hourly_profile(trips: DataFrame, first_day: str, *by: str) -> DataFrame:
    """Trips per start hour on weekdays and weekends (and the columns ``by``), with days and trips per day."""
    t = F.col("start_time")
    return (
        trips.filter(since(t, first_day))
        .groupBy(*by, F.hour(t).alias("hour"), is_weekday(F.to_date(t)).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("trips"), F.countDistinct(F.to_date(t)).alias("number_of_days"))
        .withColumn("avg", F.col("trips") / F.col("number_of_days"))
    )


def daily_trips(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date("start_time").alias("date")).agg(F.count(F.lit(1)).alias("trips"))


def daily_trips_weather(trips: DataFrame, weather: DataFrame, active_stations: DataFrame) -> DataFrame:
    """Trips per day with that day's weather, calendar flags and stations in service."""
    w = bounded_broadcast(weather.select("date", *WEATHER_MEASURES))
    active = bounded_broadcast(active_stations.select("date", F.col("stations").alias("stations_in_service")))
    daily = daily_trips(trips).join(w, "date").join(active, "date", "left")
    return with_calendar(daily).select(
        "date", "trips", *WEATHER_MEASURES, "dow", "year", "month", "holiday", "weekday",
        "weekday_non_holiday", "stations_in_service",
    )


def station_daily_weather(trips: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips per (date, start station) with weather, calendar and station attributes."""
    w = bounded_broadcast(weather.select("date", *WEATHER_MEASURES))
    st = bounded_broadcast(
        stations.select(
            F.col("normalized_id").alias("station_id"), "name", "ntaname", "boroname", "nyct2010_gid"
        )
    )
    daily = (
        trips.groupBy(F.to_date("start_time").alias("date"), F.col("start_station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .join(w, "date")
        .join(st, "station_id")
    )
    return with_calendar(daily).select(
        "date", "station_id", "trips", *WEATHER_MEASURES, "dow", "year", "month", "holiday",
        "name", "ntaname", "boroname", "nyct2010_gid",
    )


def trailing_sum(df: DataFrame, value: str, order: str, k: int = 28, out: str | None = None) -> DataFrame:
    """Sum of ``value`` over each row and the k - 1 rows before it.

    NULL until k rows exist, and wherever a value in the window is NULL.
    The frame counts rows, not calendar days. The window has no partition
    key: it runs over a table with one row per day, whose size is bounded
    by the calendar rather than by the data volume.
    """
    w = Window.orderBy(order).rowsBetween(-(k - 1), 0)
    n = F.count(value).over(w)
    return df.withColumn(out or value, F.when(n == k, F.sum(value).over(w)))


def trailing_daily_trips(daily: DataFrame, k: int = 28) -> DataFrame:
    return trailing_sum(
        daily.select("date", day_name(F.col("date")).alias("dow"), "trips"), "trips", "date", k, "monthly"
    ).select("date", "dow", "trips", "monthly")


def dow_average_trips(daily: DataFrame, first_day: str) -> DataFrame:
    return (
        daily.filter(F.col("date") >= F.lit(first_day).cast("date"))
        .groupBy(day_name(F.col("date")).alias("dow"))
        .agg(F.avg("trips").alias("avg"))
    )


def stations_used(stations: DataFrame, trips: DataFrame, first_day: str) -> DataFrame:
    """Stations that started or ended at least one trip since ``first_day``."""
    recent = trips.filter(since(F.col("start_time"), first_day))
    used = (
        recent.select(F.explode(F.array("start_station_id", "end_station_id")).alias("normalized_id"))
        .filter(F.col("normalized_id").isNotNull())
        .distinct()
    )
    return (
        stations.join(used, "normalized_id", "left_semi")
        .select(
            F.col("normalized_id").alias("id"), "latitude", "longitude", "name", "boroname", "ntaname"
        )
        .orderBy("id")
    )
