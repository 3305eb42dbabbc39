"""Cycling times between all stations over the street network that saved routes form."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.geo import haversine_m
from spokewise.sources.tables import cut_lineage

# Up to this many street segments, each task holds the whole network. Cities have far fewer.
SEGMENTS = 2_000_000


def _point(end: str) -> F.Column:
    """The exact coordinates of a segment's start or end as one number, in millionths of a degree."""
    lat, lon = ((F.col(f"{end}_{c}") * 1_000_000).cast("bigint") for c in ("latitude", "longitude"))
    return lat * 2_000_000_000 + lon


def _quickest() -> F.Column:
    return F.min(F.struct("seconds", "meters")).alias("way")


def street_segments(legs: DataFrame) -> DataFrame:
    """Each directed segment once, with its shortest duration: ``here``, ``there``, ``seconds``, ``meters``."""
    length = haversine_m(*[F.col(f"{end}_{c}").cast("double") for end in ("start", "end") for c in ("longitude", "latitude")])
    return (
        legs.select(_point("start").alias("here"), _point("end").alias("there"), F.col("duration").alias("seconds"), length.alias("meters"))
        .groupBy("here", "there").agg(_quickest()).select("here", "there", "way.*")
    )


def ways_by_search(segments: DataFrame, departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Quickest way from each station to each arrival point, found by one search per station.

    Stations are dealt to tasks, which all hold the network: only for networks of a checked size.
    """
    net = segments.toArrow()
    here, there = net["here"].to_numpy(), net["there"].to_numpy()
    points, ends = np.unique(np.concatenate([here, there]), return_inverse=True)
    order = np.argsort(ends[: len(here)], kind="stable")
    first = np.searchsorted(ends[: len(here)][order], np.arange(len(points) + 1))
    goals = np.isin(points, arrivals.select("point").distinct().toArrow()["point"].to_numpy())
    shared = segments.sparkSession.sparkContext.broadcast(
        (points, first, ends[len(here) :][order], net["seconds"].to_numpy()[order], net["meters"].to_numpy()[order], goals)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, first, there, seconds, meters, goals = shared.value
        for batch in batches:
            for station, starts in zip(batch.column("start_station_id").to_pylist(), batch.column("points").to_pylist()):
                queue = [(0.0, 0.0, int(at)) for at in np.searchsorted(points, starts)]
                best = {at: (0.0, 0.0) for _, _, at in queue}
                done: dict[int, tuple[float, float]] = {}
                while queue:
                    spent, ridden, at = heapq.heappop(queue)
                    if at in done:
                        continue
                    done[at] = spent, ridden
                    out = slice(first[at], first[at + 1])
                    for to, more, further in zip(there[out].tolist(), seconds[out].tolist(), meters[out].tolist()):
                        way = spent + more, ridden + further
                        if to not in best or way < best[to]:
                            best[to] = way
                            heapq.heappush(queue, (*way, to))
                found = [(points[at], *way) for at, way in done.items() if goals[at]]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([station] * len(found), pa.string()), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64())],
                    names=["start_station_id", "point", "seconds", "meters"],
                )

    context = segments.sparkSession.sparkContext
    stations = departures.groupBy("start_station_id").agg(F.collect_set("point").alias("points"))
    # Few rows with much work each: spread them over all cores.
    stations = stations.repartition(4 * context.defaultParallelism, "start_station_id")
    return stations.mapInArrow(search, "start_station_id string, point long, seconds double, meters double")


def ways_by_joins(segments: DataFrame, departures: DataFrame) -> DataFrame:
    """Quickest way from each station to every point it can reach, for networks of any size.

    Each pass follows one more segment from the points reached more quickly in
    the pass before, until none is. Every pass is stored, so a lost executor
    costs one pass at most.
    """
    best = departures.select(
        "start_station_id", "point", F.lit(0.0).alias("seconds"), F.lit(0.0).alias("meters"), F.lit(True).alias("new")
    )
    while not best.filter("new").isEmpty():
        onward = best.filter("new").withColumnRenamed("point", "here").join(segments.withColumnsRenamed({"seconds": "more", "meters": "further"}), "here")
        reached = onward.select(
            "start_station_id", F.col("there").alias("point"), (F.col("seconds") + F.col("more")).alias("seconds"),
            (F.col("meters") + F.col("further")).alias("meters"), F.lit(True).alias("new"),
        )
        # Of equal ways the known one stays, so that passes come to an end.
        way = F.min(F.struct("seconds", "meters", "new")).alias("way")
        known = best.withColumn("new", F.lit(False))
        best = cut_lineage(known.unionByName(reached).groupBy("start_station_id", "point").agg(way).select("start_station_id", "point", "way.*"))
    return best.drop("new")


def network_estimates(legs: DataFrame, most_segments: int = SEGMENTS) -> DataFrame:
    """Shortest cycling time, and that way's length, for each directed pair of stations with a way between them.

    Segments of any saved routes join where one ends at exactly the point where
    another starts, and are ridden in their own direction only. A station's ways
    begin where its saved routes begin, and end where routes to it end. Segments
    without a finite duration of zero or more are no part of the network.
    """
    legs = legs.filter((F.col("duration") >= 0) & (F.col("duration") < float("inf")))
    routes = legs.groupBy("start_station_id", "end_station_id").agg(
        F.min_by(_point("start"), "number").alias("first"), F.max_by(_point("end"), "number").alias("last")
    )
    departures = routes.select("start_station_id", F.col("first").alias("point")).distinct()
    arrivals = routes.select("end_station_id", F.col("last").alias("point")).distinct()
    segments = cut_lineage(street_segments(legs))
    if segments.count() <= most_segments:
        ways = ways_by_search(segments, departures, arrivals)
    else:
        ways = ways_by_joins(segments, departures)
    return (
        ways.join(arrivals, "point").filter(F.col("start_station_id") != F.col("end_station_id"))
        .groupBy("start_station_id", "end_station_id").agg(_quickest())
        .select("start_station_id", "end_station_id", F.col("way.seconds").alias("duration_in_seconds"), F.col("way.meters").alias("distance_in_meters"))
    )
