"""Zone polygon layers: census tracts and taxi zones, reprojected to degrees.

Layers are stored with vertices in state-plane feet. Loading converts each
vertex to longitude and latitude inside Spark (nested ``transform``) and adds
the bounding box used by the containment join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.geo import bbox_sql, reproject_geom_sql


def reproject_layer(layer: DataFrame) -> DataFrame:
    """Every vertex from state-plane feet to degrees, with a bounding box."""
    attrs = [c for c in layer.columns if c != "geom"]
    out = layer.select(*attrs, F.expr(reproject_geom_sql("geom")).alias("geom"))
    return out.select(
        "*",
        F.expr(bbox_sql("geom", "lon", "array_min")).alias("min_lon"),
        F.expr(bbox_sql("geom", "lat", "array_min")).alias("min_lat"),
        F.expr(bbox_sql("geom", "lon", "array_max")).alias("max_lon"),
        F.expr(bbox_sql("geom", "lat", "array_max")).alias("max_lat"),
    )


def zone_vertices(tracts: DataFrame, boroname: str | None = None, boroct2010: str | None = None) -> DataFrame:
    """One row per vertex of every ring of every part, with 1-based positions."""
    if boroname is not None:
        tracts = tracts.filter(F.col("boroname") == boroname)
    if boroct2010 is not None:
        tracts = tracts.filter(F.col("boroct2010") == boroct2010)
    parts = tracts.select(
        "gid", "boroname", "boroct2010", "ntacode", "ntaname", F.posexplode("geom").alias("p", "rings")
    )
    rings = parts.select("*", F.posexplode("rings").alias("r", "ring")).drop("rings")
    verts = rings.select("*", F.posexplode("ring").alias("v", "pt")).drop("ring")
    return verts.select(
        "gid",
        (F.col("p") + 1).alias("part"),
        (F.col("r") + 1).alias("ring"),
        (F.col("v") + 1).alias("vertex"),
        F.col("pt.lon").alias("lon"),
        F.col("pt.lat").alias("lat"),
        "boroname", "boroct2010", "ntacode", "ntaname",
    )
