"""Geometry as Spark column maths: distances, reprojection, containment, polylines.

Polygons are ``array<array<array<struct>>>`` values (parts, rings, vertices),
the first ring of a part being its outline and later rings its holes. All
functions build SQL higher-order expressions, so they run in the JVM over any
number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres, used for great-circle lengths.
EARTH_RADIUS_M = 6371008.771
METRES_PER_MILE = 1609.344


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(h))


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """The same distance as SQL text, for use inside lambda expressions."""
    return (
        f"(2 * {EARTH_RADIUS_M} * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


class LambertConic:
    """Inverse Lambert conformal conic (two standard parallels) on an ellipsoid.

    Follows the closed-form inverse of Snyder's *Map Projections: A Working
    Manual* (1987): isometric latitude from the cone radius, then latitude by
    the series in the conformal latitude, which is exact to far below a
    micro-degree for Earth's eccentricity.
    """

    def __init__(self, a, inv_f, lat1, lat2, lat0, lon0, false_easting, false_northing, unit):
        f = 1.0 / inv_f
        e2 = 2 * f - f * f
        e = math.sqrt(e2)
        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))

        def m(p):
            return math.cos(p) / math.sqrt(1 - e2 * math.sin(p) ** 2)

        def t(p):
            s = math.sin(p)
            return math.tan(math.pi / 4 - p / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

        self.n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
        self.big_f = m(p1) / (self.n * t(p1) ** self.n)
        self.a = a
        self.rho0 = a * self.big_f * t(p0) ** self.n
        self.lon0 = math.radians(lon0)
        self.fe = false_easting
        self.fn = false_northing
        self.unit = unit
        self.e2 = e2

    def to_lonlat_sql(self, x: str, y: str) -> tuple[str, str]:
        """SQL expressions for longitude and latitude (degrees) of projected x, y."""
        n, rho0 = self.n, self.rho0
        xm = f"(({x}) - {self.fe!r}) * {self.unit!r}"
        ym = f"({rho0!r} - (({y}) - {self.fn!r}) * {self.unit!r})"
        rho = f"(sqrt(pow({xm}, 2) + pow({ym}, 2)))"
        theta = f"atan2({xm}, {ym})"
        tt = f"pow({rho} / {self.a * self.big_f!r}, {1.0 / n!r})"
        chi = f"(pi() / 2 - 2 * atan({tt}))"
        e2 = self.e2
        c2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
        c4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
        c6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
        c8 = 4279 * e2**4 / 161280
        lat = (
            f"degrees({chi} + {c2!r} * sin(2 * {chi}) + {c4!r} * sin(4 * {chi})"
            f" + {c6!r} * sin(6 * {chi}) + {c8!r} * sin(8 * {chi}))"
        )
        lon = f"degrees({theta} / {n!r} + {self.lon0!r})"
        return lon, lat


# New York Long Island state plane: Lambert conformal conic on GRS80, standard
# parallels 40°40' and 41°02' N, origin 40°10' N 74° W, false easting
# 984250 ft, false northing 0, US survey foot (1200/3937 m).
NY_LONG_ISLAND_FT = LambertConic(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=40 + 40 / 60,
    lat2=41 + 2 / 60,
    lat0=40 + 10 / 60,
    lon0=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit=0.3048006096012192,
)


def reproject_geom_sql(geom: str, proj: LambertConic = NY_LONG_ISLAND_FT) -> str:
    """Map every vertex of a polygon column from (x, y) to (lon, lat)."""
    lon, lat = proj.to_lonlat_sql("v.x", "v.y")
    return (
        f"transform({geom}, part -> transform(part, ring -> transform(ring, v -> "
        f"named_struct('lon', {lon}, 'lat', {lat}))))"
    )


def bbox_sql(geom: str, field: str, agg: str) -> str:
    """Smallest or largest vertex coordinate of a polygon column."""
    return f"{agg}(transform(flatten(flatten({geom})), v -> v.{field}))"


def _edge_crosses(r: str, px: str, py: str) -> str:
    a, b = f"{r}[i]", f"{r}[i + 1]"
    return (
        f"(({a}.lat > {py}) != ({b}.lat > {py}) AND "
        f"{px} < ({b}.lon - {a}.lon) * ({py} - {a}.lat) / ({b}.lat - {a}.lat) + {a}.lon)"
    )


def _edge_touches(r: str, px: str, py: str) -> str:
    a, b = f"{r}[i]", f"{r}[i + 1]"
    return (
        f"(({b}.lon - {a}.lon) * ({py} - {a}.lat) - ({b}.lat - {a}.lat) * ({px} - {a}.lon) = 0"
        f" AND {px} BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon)"
        f" AND {py} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat))"
    )


def _ring_inside(r: str, px: str, py: str) -> str:
    return (
        f"aggregate(sequence(0, size({r}) - 2), false, (acc, i) -> acc != {_edge_crosses(r, px, py)})"
    )


def _ring_touches(r: str, px: str, py: str) -> str:
    return f"exists(sequence(0, size({r}) - 2), i -> {_edge_touches(r, px, py)})"


def contains_sql(geom: str, px: str, py: str) -> str:
    """True when the point lies strictly inside the polygon.

    Inside means inside some part's outline by even-odd ray casting and
    neither inside nor on any hole of that part; boundary points are outside.
    """
    outer = "part[0]"
    return (
        f"exists({geom}, part -> {_ring_inside(outer, px, py)} AND NOT {_ring_touches(outer, px, py)}"
        f" AND NOT exists(slice(part, 2, greatest(size(part) - 1, 1)), h -> size(part) > 1 AND "
        f"({_ring_inside('h', px, py)} OR {_ring_touches('h', px, py)})))"
    )


def decode_polyline_sql(encoded: str) -> str:
    """Decode an encoded polyline (1e-5 degrees) to ``array<struct<lat, lon>>``.

    The text splits into variable-length integers: characters from '_' up
    carry a continuation bit, the last character of a number lies in '?'..'^'.
    Each number is five-bit groups, zig-zag signed; values alternate latitude
    and longitude deltas, whose running sums are the coordinates.
    """
    tokens = f"regexp_extract_all({encoded}, '([_-~]*[?-^])', 1)"
    value = (
        "aggregate(sequence(0, length(tok) - 1), cast(0 as bigint), (acc, k) -> "
        "acc | shiftleft(cast((ascii(substr(tok, k + 1, 1)) - 63) & 31 as bigint), 5 * k))"
    )
    signed = (
        f"transform({tokens}, tok -> CASE WHEN ({value}) & 1 = 1 "
        f"THEN -shiftright({value}, 1) - 1 ELSE shiftright({value}, 1) END)"
    )
    start = "cast(named_struct('lat', 0, 'lon', 0, 'points', array()) as struct<lat:bigint,lon:bigint,points:array<struct<lat:double,lon:double>>>)"
    # The array of one element binds the deltas, so they are computed once.
    return (
        f"aggregate(array({signed}), cast(null as array<struct<lat:double,lon:double>>), (z, d) -> "
        f"aggregate(slice(sequence(0, size(d)), 1, size(d) div 2), {start}, (s, i) -> named_struct("
        "'lat', s.lat + d[2 * i], 'lon', s.lon + d[2 * i + 1], 'points', concat(s.points, array(named_struct("
        "'lat', (s.lat + d[2 * i]) / 1e5D, 'lon', (s.lon + d[2 * i + 1]) / 1e5D)))), s -> s.points))"
    )
