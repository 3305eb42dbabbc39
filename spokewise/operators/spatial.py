"""Point-in-polygon tagging as a grid-cell equi-join.

Spark has no spatial index, so each polygon's bounding box is cut into grid
cells and points join on their cell: an equi-join that Spark can hash or
broadcast, instead of testing every point against every polygon. Candidate
pairs then pass the bounding-box test and the exact even-odd containment
test. Works for any point table, from stations to individual trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.geo import EARTH_RADIUS_M, contains_sql, haversine_m
from spokewise.sources.tables import BROADCAST_MAX_ROWS, cut_lineage

# Grid cell edge in degrees (about 1 km in latitude at New York).
CELL_DEG = 0.01
# Parts that the points of each cell are dealt to when shapes are too many to broadcast.
CELL_PARTS = 16
# Width of the smallest cells in which the nearest place is looked for.
FIRST_CELL_M = 500


def polygon_cells(layer: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """(gid, cx, cy) for every grid cell touched by each polygon's bounding box."""
    return layer.select(
        "gid",
        F.explode(F.sequence(F.floor(F.col("min_lon") / cell), F.floor(F.col("max_lon") / cell))).alias("cx"),
        F.col("min_lat"),
        F.col("max_lat"),
    ).select(
        "gid", "cx",
        F.explode(F.sequence(F.floor(F.col("min_lat") / cell), F.floor(F.col("max_lat") / cell))).alias("cy"),
    )


def _layer_bounded(layer: DataFrame, cell: float, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """One aggregate proves the size of a layer and of its grid cells."""
    ncells = (
        (F.floor(F.col("max_lon") / cell) - F.floor(F.col("min_lon") / cell) + 1)
        * (F.floor(F.col("max_lat") / cell) - F.floor(F.col("min_lat") / cell) + 1)
    )
    row = layer.agg(F.count(F.lit(1)).alias("n"), F.sum(ncells).alias("cells")).first()
    return row["n"] <= max_rows and (row["cells"] or 0) <= max_rows


def containing_polygon(
    points: DataFrame, key: str, lon: str, lat: str, layer: DataFrame, cell: float = CELL_DEG
) -> DataFrame:
    """(key, gid) of the lowest-gid polygon strictly containing each point.

    Points on a boundary, in a hole, or outside every polygon give no row.
    The polygon side (shapes and their grid cells) is broadcast when one
    aggregate shows it is small; the points, which may be trips, are never
    shuffled then.
    """
    pts = points.select(key, F.col(lon).alias("px"), F.col(lat).alias("py")).filter(
        F.col("px").isNotNull() & F.col("py").isNotNull()
    )
    pts = pts.withColumns({"cx": F.floor(F.col("px") / cell), "cy": F.floor(F.col("py") / cell)})
    small = _layer_bounded(layer, cell)
    cells = polygon_cells(layer, cell)
    shapes = layer.select("gid", "geom", "min_lon", "min_lat", "max_lon", "max_lat")
    own = ["cx", "cy"]
    if small:
        cells, shapes = F.broadcast(cells), F.broadcast(shapes)
    else:  # a crowded cell is split over tasks
        own.append("part")
        cells = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CELL_PARTS - 1))))
        pts = pts.withColumn("part", F.pmod(F.hash("px", "py"), F.lit(CELL_PARTS)))
    cand = pts.join(cells, own).join(shapes, "gid")
    inside = cand.filter(
        F.col("px").between(F.col("min_lon"), F.col("max_lon"))
        & F.col("py").between(F.col("min_lat"), F.col("max_lat"))
        & F.expr(contains_sql("geom", "px", "py"))
    )
    return inside.groupBy(key).agg(F.min("gid").alias("gid"))


def nearest_place(points: DataFrame, key: str, places: DataFrame, place: str, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """(key, place, distance_in_meters): the nearest of ``places`` to each point, the smallest id on a tie.

    Points and places lie on a sphere, cut into cubic cells. A point is compared
    with the places in its own and the neighbouring cells. If the nearest one is
    no farther than a cell is wide, no other can be closer. The remaining points
    try cells four times as wide, until one cell holds the whole sphere. Rows
    without coordinates are left out, and without places there is no result.
    """
    x, y = F.radians("lon"), F.radians("lat")
    axes = {"x": F.cos(y) * F.cos(x), "y": F.cos(y) * F.sin(x), "z": F.sin(y)}

    def on_sphere(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(name), F.col(lon).cast("double").alias("lon"), F.col(lat).cast("double").alias("lat")).dropna().withColumns(axes)

    known = cut_lineage(on_sphere(places, place).select(F.col(place).alias("id"), F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), *axes))
    left, found, width = cut_lineage(on_sphere(points, key)), [], FIRST_CELL_M / EARTH_RADIUS_M
    while not known.isEmpty() and not left.isEmpty():
        cells = [F.floor(F.col(a) / width).alias(f"c{a}") for a in axes]
        near = left.select(key, "lon", "lat", *cells)
        for a in axes:
            near = near.withColumn(f"c{a}", F.explode(F.sequence(F.col(f"c{a}") - 1, F.col(f"c{a}") + 1)))
        pairs = near.join(known.select("id", "to_lon", "to_lat", *cells), [f"c{a}" for a in axes])
        away = haversine_m(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
        best = pairs.groupBy(key).agg(F.min(F.struct(away.alias("away"), "id")).alias("best"))
        chord = 2 * F.sin(F.col("best.away") / (2 * EARTH_RADIUS_M))
        # Cells wider than the sphere leave nothing out.
        settled = cut_lineage(best.filter((chord < width * (1 - 1e-9)) | F.lit(width > 2)))
        found.append(settled.select(key, F.col("best.id").alias(place), F.col("best.away").alias("distance_in_meters")))
        left, width = cut_lineage(left.join(settled.select(key), key, "left_anti")), width * 4
    if not found:
        return left.limit(0).select(key, F.lit(None).cast(places.schema[place].dataType).alias(place), F.lit(None).cast("double").alias("distance_in_meters"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def tag_points(
    points: DataFrame,
    key: str,
    lon: str,
    lat: str,
    layer: DataFrame,
    gid_as: str,
    attrs: dict[str, str],
    cell: float = CELL_DEG,
) -> DataFrame:
    """Add the containing polygon's gid (as ``gid_as``) and attributes; NULLs when none."""
    hits = containing_polygon(points, key, lon, lat, layer, cell)
    info = layer.select(F.col("gid"), *[F.col(src).alias(dst) for src, dst in attrs.items()])
    tagged = hits.join(info, "gid").withColumnRenamed("gid", gid_as)
    drop = [c for c in [gid_as, *attrs.values()] if c in points.columns]
    return points.drop(*drop).join(tagged, key, "left")
