"""Cycling routes: stored route segments and saved directions responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from spokewise.functions.geo import decode_polyline_sql, haversine_sql
from spokewise.sources.tables import bounded_broadcast

SEGMENT_KEY = ("start_station_id", "end_station_id", "number")
COORDS = ("start_latitude", "start_longitude", "end_latitude", "end_longitude")
LEG_COLUMNS = ("id", "station_direction_id", *SEGMENT_KEY, *COORDS, "duration")

DIRECTIONS_SCHEMA = StructType(
    [
        StructField("status", StringType()),
        StructField(
            "routes",
            ArrayType(
                StructType(
                    [
                        StructField(
                            "legs",
                            ArrayType(
                                StructType(
                                    [
                                        StructField(
                                            "steps",
                                            ArrayType(
                                                StructType(
                                                    [
                                                        StructField(
                                                            "polyline",
                                                            StructType([StructField("points", StringType())]),
                                                        ),
                                                        StructField(
                                                            "duration",
                                                            StructType([StructField("value", DoubleType())]),
                                                        ),
                                                    ]
                                                )
                                            ),
                                        )
                                    ]
                                )
                            ),
                        )
                    ]
                )
            ),
        ),
    ]
)


def _typed_legs(legs: DataFrame) -> DataFrame:
    return legs.select(
        F.col("id").cast("bigint"), F.col("station_direction_id").cast("int"),
        F.col("start_station_id").cast("string"), F.col("end_station_id").cast("string"),
        F.col("number").cast("int"),
        *[F.col(c).cast("decimal(9,6)") for c in COORDS],
        F.col("duration").cast("double"),
    )


def route_legs_load(legs: DataFrame) -> DataFrame:
    """One segment per (start, end, number): where a key repeats, the lowest id stays."""
    w = Window.partitionBy(*SEGMENT_KEY).orderBy("id")
    return (
        _typed_legs(legs).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") == 1).drop("rank")
    )


def repeated_route_legs(legs: DataFrame) -> DataFrame:
    """Segment keys loaded more than once, with every id carrying them and the one kept."""
    return (
        _typed_legs(legs)
        .groupBy(*SEGMENT_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("copies") > 1)
        .withColumn("kept_id", F.col("ids")[0])
    )


def directions_to_legs(directions: DataFrame) -> DataFrame:
    """Numbered route segments from the latest saved directions response per pair.

    Steps of the first leg of the first route are decoded to points; each
    pair of consecutive points within a step is a segment, numbered from 1
    across steps. A step's duration is shared among its segments in
    proportion to their great-circle length (equally when the step has no
    length). The whole response of a pair is one row, so numbering needs no
    shuffle.
    """
    latest = directions.groupBy("start_station_id", "end_station_id").agg(
        F.max_by("response", "fetched_at").alias("response")
    )
    doc = (
        latest.select(
            "start_station_id", "end_station_id", F.from_json("response", DIRECTIONS_SCHEMA).alias("doc")
        )
        .select(
            "start_station_id", "end_station_id",
            F.expr("get(get(doc.routes, 0).legs, 0).steps").alias("steps"),
        )
        .filter(F.col("steps").isNotNull())
    )
    length = haversine_sql("s.a.lon", "s.a.lat", "s.b.lon", "s.b.lat")
    per_step = (
        f"transform(steps, st -> aggregate(array({decode_polyline_sql('st.polyline.points')}), "
        "cast(null as array<struct<a:struct<lat:double,lon:double>,b:struct<lat:double,lon:double>,"
        "len:double,value:double>>), (z, pts) -> "
        "transform(filter(sequence(1, greatest(size(pts) - 1, 1)), k -> k < size(pts)), k -> named_struct("
        "'a', pts[k - 1], 'b', pts[k], 'len', cast(null as double), 'value', st.duration.value))))"
    )
    with_len = (
        "transform(seg_steps, segs -> transform(segs, s -> "
        f"named_struct('a', s.a, 'b', s.b, 'len', {length}, 'value', s.value)))"
    )
    shared = (
        "flatten(transform(len_steps, segs -> aggregate(array(aggregate(segs, cast(0 as double), "
        "(acc, s) -> acc + s.len)), cast(null as array<struct<a:struct<lat:double,lon:double>,"
        "b:struct<lat:double,lon:double>,duration:double>>), (z, total) -> "
        "transform(segs, s -> named_struct('a', s.a, 'b', s.b, 'duration', "
        "CASE WHEN total > 0 THEN s.value * s.len / total ELSE s.value / size(segs) END)))))"
    )
    segs = (
        doc.select("start_station_id", "end_station_id", F.expr(per_step).alias("seg_steps"))
        .select("start_station_id", "end_station_id", F.expr(with_len).alias("len_steps"))
        .select("start_station_id", "end_station_id", F.expr(shared).alias("segs"))
    )
    return segs.select(
        "start_station_id", "end_station_id", F.posexplode("segs").alias("pos", "s")
    ).select(
        "start_station_id", "end_station_id",
        (F.col("pos") + 1).cast("int").alias("number"),
        F.col("s.a.lat").cast("decimal(9,6)").alias("start_latitude"),
        F.col("s.a.lon").cast("decimal(9,6)").alias("start_longitude"),
        F.col("s.b.lat").cast("decimal(9,6)").alias("end_latitude"),
        F.col("s.b.lon").cast("decimal(9,6)").alias("end_longitude"),
        F.col("s.duration").alias("duration"),
    )


def append_route_legs(legs: DataFrame, new_segments: DataFrame) -> DataFrame:
    """Route legs with new segments appended under fresh ids and route numbers.

    Fresh ids continue after the largest existing id. The two offsets are
    scalars; numbering runs over a table of one row per new station pair
    (a running sum of segment counts), never over the segments themselves.
    """
    base = legs.agg(
        F.coalesce(F.max("id"), F.lit(0)).alias("max_id"),
        F.coalesce(F.max("station_direction_id"), F.lit(0)).alias("max_dir"),
    ).first()
    order = Window.orderBy("start_station_id", "end_station_id")
    pairs = (
        new_segments.groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("pair_no", F.row_number().over(order))
        .withColumn("before", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    )
    fresh = new_segments.join(
        bounded_broadcast(pairs), ["start_station_id", "end_station_id"]
    ).select(
        (F.lit(base["max_id"]) + F.coalesce("before", F.lit(0)) + F.col("number")).cast("bigint").alias("id"),
        (F.lit(base["max_dir"]) + F.col("pair_no")).cast("int").alias("station_direction_id"),
        *SEGMENT_KEY, *COORDS, "duration",
    )
    return _typed_legs(legs).unionByName(_typed_legs(fresh))
