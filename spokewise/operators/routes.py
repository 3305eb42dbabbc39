"""Route estimates: expected cycling time and distance per pair, and segment traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.geo import haversine_m
from spokewise.sources.tables import bounded_broadcast


def expected_durations(legs: DataFrame) -> DataFrame:
    """Per directed station pair: summed segment durations and great-circle lengths."""
    seg_len = haversine_m(
        F.col("start_longitude").cast("double"), F.col("start_latitude").cast("double"),
        F.col("end_longitude").cast("double"), F.col("end_latitude").cast("double"),
    )
    return legs.groupBy("start_station_id", "end_station_id").agg(
        F.sum("duration").alias("duration_in_seconds"),
        F.sum(seg_len).alias("distance_in_meters"),
    )


def segment_traffic(pairs: DataFrame, legs: DataFrame) -> DataFrame:
    """Trips carried by each directed route segment, quietest first.

    Each pair's trip count is added to every segment of its route; round
    trips and pairs without a route add nothing. Both inputs grow with the
    square of the station count, so they join by shuffle on the pair key.
    """
    seg = ["start_latitude", "start_longitude", "end_latitude", "end_longitude"]
    return (
        pairs.filter(F.col("start_station_id") != F.col("end_station_id"))
        .join(legs.select("start_station_id", "end_station_id", *seg), ["start_station_id", "end_station_id"])
        .groupBy(*seg)
        .agg(F.sum("count").alias("total"))
        .orderBy("total")
    )


def route_requests(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One cycling-directions request per directed station pair ridden.

    Origin and destination are 'lat,lon' texts of the two stations, each
    number in its shortest round-trip decimal form.
    """
    pairs = trips.select("start_station_id", "end_station_id").distinct()
    located = stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "normalized_id",
        F.concat_ws(",", F.col("latitude").cast("string"), F.col("longitude").cast("string")).alias("where"),
    )
    st = bounded_broadcast(located)
    return (
        pairs.join(st.select(F.col("normalized_id").alias("start_station_id"), F.col("where").alias("origin")), "start_station_id")
        .join(st.select(F.col("normalized_id").alias("end_station_id"), F.col("where").alias("destination")), "end_station_id")
        .select("start_station_id", "end_station_id", "origin", "destination", F.lit("bicycling").alias("mode"))
    )
