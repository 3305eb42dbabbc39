"""Station reconciliation: infer stations missing from the official list, merge, tag zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.spatial import nearest_place, tag_points
from spokewise.sources.tables import bounded_broadcast, cut_lineage

TRIPS_SOURCE, OFFICIAL_SOURCE = "trips_data", "website"
ZONE_COLUMNS = ("nyct2010_gid", "boroname", "ntacode", "ntaname", "taxi_zone_gid", "taxi_zone_name")
STATION_COLUMNS = ("normalized_id", "name", "latitude", "longitude", "data_source")


def _endpoint_records(trips: DataFrame) -> DataFrame:
    """(id, name, latitude, longitude) of every trip start and trip end."""
    rec = F.array(
        F.struct(
            F.col("start_station_id").alias("id"), F.col("start_station_name").alias("name"),
            F.col("start_latitude").alias("lat"), F.col("start_longitude").alias("lon"),
        ),
        F.struct(
            F.col("end_station_id").alias("id"), F.col("end_station_name").alias("name"),
            F.col("end_latitude").alias("lat"), F.col("end_longitude").alias("lon"),
        ),
    )
    return trips.select(F.inline(rec)).filter(F.col("id").isNotNull())


def infer_stations(trips: DataFrame, official: DataFrame, weight: str = "distinct") -> DataFrame:
    """Stations seen on trips but absent from the official list.

    With ``weight="distinct"`` repeated (id, name, latitude, longitude)
    records count once, so the winning name and place is the one with the
    most distinct raw records; with ``weight="trips"`` every trip end counts.
    Coordinates are rounded to 4 places (half away from zero) before
    counting; ties go to the smallest name, then latitude, then longitude,
    NULLs last.
    """
    known = bounded_broadcast(official.select(F.col("normalized_id").alias("id")))
    recs = _endpoint_records(trips).join(known, "id", "left_anti")
    if weight == "distinct":
        recs = recs.distinct()
    elif weight != "trips":
        raise ValueError(f"weight must be 'distinct' or 'trips', not {weight!r}")
    counted = recs.groupBy(
        "id", "name",
        F.round("lat", 4).cast("double").alias("latitude"),
        F.round("lon", 4).cast("double").alias("longitude"),
    ).agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("id").orderBy(
        F.desc("n"), F.asc_nulls_last("name"), F.asc_nulls_last("latitude"), F.asc_nulls_last("longitude")
    )
    return (
        counted.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") == 1)
        .select(
            F.col("id").alias("normalized_id"), "name", "latitude", "longitude",
            F.lit(TRIPS_SOURCE).alias("data_source"),
        )
    )


def upsert_stations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new ids; for ids present in ``incoming`` take its name, place and source.

    Incoming values win even when NULL. Zone columns of the existing table,
    when present, are kept. Applying the same incoming rows twice changes
    nothing.
    """
    inc = incoming.select(
        "normalized_id",
        *[F.col(c).alias(f"new_{c}") for c in STATION_COLUMNS[1:]],
        F.lit(True).alias("matched"),
    )
    extra = [c for c in existing.columns if c not in STATION_COLUMNS]
    merged = existing.join(inc, "normalized_id", "full_outer")
    hit = F.col("matched").isNotNull()
    return merged.select(
        "normalized_id",
        *[F.when(hit, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in STATION_COLUMNS[1:]],
        *extra,
    )


def station_crosswalk(stations: DataFrame) -> DataFrame:
    """Each station known only from trips, with the nearest one of the official list.

    Names play no part, and distance has no limit. Without any official station
    the official columns and the distance are NULL.
    """
    placed = stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    listed = placed.filter(F.col("data_source") == OFFICIAL_SOURCE).withColumnRenamed("normalized_id", "official_id")
    known = placed.filter(F.col("data_source") == TRIPS_SOURCE)
    return (
        known.select("normalized_id", "name").join(nearest_place(known, "normalized_id", listed, "official_id"), "normalized_id", "left")
        .join(listed.select("official_id", F.col("name").alias("official_name")), "official_id", "left")
        .select("normalized_id", "name", "official_id", "official_name", "distance_in_meters")
    )


def tag_station_zones(stations: DataFrame, tracts: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Tract and taxi zone of each station, recomputed from scratch; NULLs outside."""
    # Both layers read the station list twice (candidates and the final join),
    # so it is materialised once rather than recomputed from trips each time.
    base = cut_lineage(stations.select(*STATION_COLUMNS))
    with_tract = tag_points(
        base, "normalized_id", "longitude", "latitude", tracts, "nyct2010_gid",
        {"boroname": "boroname", "ntacode": "ntacode", "ntaname": "ntaname"},
    )
    with_zone = tag_points(
        with_tract, "normalized_id", "longitude", "latitude", taxi_zones, "taxi_zone_gid",
        {"zone": "taxi_zone_name"},
    )
    geom = F.when(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
        F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")),
    )
    return with_zone.select(*STATION_COLUMNS, *ZONE_COLUMNS, geom.alias("geom"))
