"""Station sources: the official station list and saved station-feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from spokewise.functions.text import pad_site_id

OFFICIAL_SOURCE = "website"

FEED_SCHEMA = StructType(
    [
        StructField(
            "data",
            StructType(
                [
                    StructField(
                        "supply",
                        StructType(
                            [
                                StructField(
                                    "stations",
                                    ArrayType(
                                        StructType(
                                            [
                                                StructField("siteId", StringType()),
                                                StructField("stationName", StringType()),
                                                StructField(
                                                    "location",
                                                    StructType(
                                                        [
                                                            StructField("lat", DoubleType()),
                                                            StructField("lng", DoubleType()),
                                                        ]
                                                    ),
                                                ),
                                            ]
                                        )
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)


class RejectedLoad(ValueError):
    """A load whose input breaks a key or NOT NULL rule; nothing is written."""


def official_station_load(station_list: DataFrame) -> DataFrame:
    """The stations table as given by the official list, tagged with its source.

    Rejects the load when an id repeats or a name is missing; the check is
    one aggregate over the list.
    """
    bad = station_list.agg(
        (F.count(F.lit(1)) - F.countDistinct("id")).alias("repeats"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
    ).first()
    if bad["repeats"] or bad["null_names"] or bad["null_ids"]:
        raise RejectedLoad(
            f"station list rejected: {bad['repeats']} repeated ids, "
            f"{bad['null_names']} missing names, {bad['null_ids']} missing ids"
        )
    return station_list.select(
        F.col("id").alias("normalized_id"),
        "name",
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.lit(OFFICIAL_SOURCE).alias("data_source"),
    )


def flatten_station_feed(feed: DataFrame) -> DataFrame:
    """One row per station of each saved feed response, ids padded to the list form."""
    doc = F.from_json(F.col("response"), FEED_SCHEMA)
    return (
        feed.select(
            F.col("snapshot_time").cast("timestamp_ntz").alias("snapshot_time"),
            F.explode(doc["data"]["supply"]["stations"]).alias("s"),
        )
        .select(
            "snapshot_time",
            pad_site_id(F.col("s.siteId")).alias("id"),
            F.col("s.stationName").alias("name"),
            F.col("s.location.lat").alias("latitude"),
            F.col("s.location.lng").alias("longitude"),
        )
    )


def export_station_lists(stations: DataFrame, dest: str) -> None:
    """Write one headed CSV per snapshot (id, name, latitude, longitude), sorted by id.

    Each snapshot is one shuffle partition, sorted within; a snapshot holds a
    few thousand stations, so one task per file stays small.
    """
    (
        stations.withColumn("snapshot", F.date_format("snapshot_time", "yyyyMMdd'T'HHmmss"))
        .repartition("snapshot")
        .sortWithinPartitions("snapshot", "id")
        .select("snapshot", "id", "name", "latitude", "longitude")
        .write.mode("overwrite")
        .partitionBy("snapshot")
        .option("header", True)
        .csv(dest)
    )
