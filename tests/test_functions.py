"""Column functions on small hand-made rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.functions import geo, text
from spokewise.functions.quantiles import approx_quantiles, exact_quantiles


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_trip_times_in_both_layouts(spark):
    df = one_col(spark, ["9/1/2014 00:00:25", "1/1/2015 0:01", "2018-01-01 13:50:57.4340",
                         "12/31/2015 23:59", "13/1/2015 0:01", "2015-02-30 00:00:00", "noon", None])
    got = [r[0] for r in df.select(text.parse_trip_time(F.col("v"))).collect()]
    assert got == [
        dt.datetime(2014, 9, 1, 0, 0, 25), dt.datetime(2015, 1, 1, 0, 1),
        dt.datetime(2018, 1, 1, 13, 50, 57, 434000), dt.datetime(2015, 12, 31, 23, 59),
        None, None, None, None,
    ]


@pytest.mark.parametrize(
    "sid,when,expected",
    [
        ("72.0", "2021-01-31 23:59:59", "72"), ("72.00", "2021-01-31 23:59:59", "72"),
        ("72.000", "2021-01-31 23:59:59", "72.000"), ("5329.1", "2021-01-31 23:59:59", "5329.1"),
        ("5329.1", "2021-02-01 00:00:00", "5329.10"), ("5329.10", "2021-02-01 00:00:00", "5329.10"),
        ("72.0", "2021-02-01 00:00:00", "72.00"), ("JC013", "2021-02-01 00:00:00", "JC013"),
        ("72.0", None, None), (None, "2021-02-01 00:00:00", None),
    ],
)
def test_station_id_normalisation(spark, sid, when, expected):
    df = spark.createDataFrame([(sid, when)], "i string, t string")
    got = df.select(text.normalize_station_id(F.col("i"), F.col("t").cast("timestamp_ntz"))).first()[0]
    assert got == expected


def test_lenient_integers(spark):
    df = one_col(spark, ["", "NULL", "1985.0", "1985.5", "-1.5", "\\N", "2"])
    got = [r[0] for r in df.select(text.lenient_int(text.scrub(F.col("v")))).collect()]
    assert got == [None, None, 1985, 1986, -2, None, 2]


def test_feed_ids_are_padded(spark):
    df = one_col(spark, ["5329.1", "5329.10", "JC013", "72", None])
    assert [r[0] for r in df.select(text.pad_site_id(F.col("v"))).collect()] == [
        "5329.10", "5329.10", "JC013", "72", None]


def test_haversine_law(spark):
    df = spark.createDataFrame([(-74.0, 40.700, -74.0, 40.708)], "a double, b double, c double, d double")
    assert df.select(geo.haversine_m(*map(F.col, "abcd"))).first()[0] == pytest.approx(889.561, abs=1e-3)


def test_state_plane_inverse_projection(spark):
    lon, lat = geo.NY_LONG_ISLAND_FT.to_lonlat_sql("x", "y")
    df = spark.createDataFrame([(984250.0, 0.0), (988000.0, 212000.0)], "x double, y double")
    got = df.select(F.expr(lon), F.expr(lat)).collect()
    assert got[0][0] == pytest.approx(-74.0, abs=1e-7) and got[0][1] == pytest.approx(40.1666667, abs=1e-7)
    assert got[1][0] == pytest.approx(-73.9864659, abs=1e-7) and got[1][1] == pytest.approx(40.7485668, abs=1e-7)


def test_polyline_decoding(spark):
    # The example polyline of the public encoding description.
    df = one_col(spark, ["_p~iF~ps|U_ulLnnqC_mqNvxq`@", ""])
    rows = df.select(F.expr(geo.decode_polyline_sql("v")).alias("p")).collect()
    assert [(p.lat, p.lon) for p in rows[0].p] == [(38.5, -120.2), (40.7, -120.95), (43.252, -126.453)]
    assert rows[1].p == []


def _square(lo, hi):
    return [{"lon": lo, "lat": lo}, {"lon": hi, "lat": lo}, {"lon": hi, "lat": hi}, {"lon": lo, "lat": hi}, {"lon": lo, "lat": lo}]


def test_containment_with_hole_and_boundary(spark):
    poly = [[_square(0.0, 10.0), _square(4.0, 6.0)]]
    pts = [(2, 2), (5, 5), (0, 5), (11, 5), (4, 5), (6.5, 5)]
    df = spark.createDataFrame(
        [(poly, float(x), float(y)) for x, y in pts],
        "g array<array<array<struct<lon:double,lat:double>>>>, px double, py double",
    )
    got = [r[0] for r in df.select(F.expr(geo.contains_sql("g", "px", "py"))).collect()]
    assert got == [True, False, False, False, False, True]


def test_exact_quantiles_law(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    got = {r.prob: r.value for r in exact_quantiles(df, "v", (0.1, 0.5, 0.99)).collect()}
    assert got[0.1] == pytest.approx(1.3) and got[0.5] == pytest.approx(2.5) and got[0.99] == pytest.approx(9.79)


def test_exact_quantiles_match_numpy_with_ties(spark):
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(10, 3, 5000), np.full(3000, 7.25), rng.integers(0, 5, 2000)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(7)
    probs = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
    got = {r.prob: r.value for r in exact_quantiles(df, "v", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_approx_quantiles_rank_bound(spark):
    np = pytest.importorskip("numpy")
    vals = np.sort(np.random.default_rng(3).exponential(5, 20000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    n = len(vals)
    for r in approx_quantiles(df, "v").collect():
        lo = vals[max(1, int(np.ceil((r.prob - 0.01) * n))) - 1]
        hi = vals[min(n, int(np.ceil((r.prob + 0.01) * n))) - 1]
        assert lo <= r.value <= hi


def test_approx_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert all(r.value is None for r in approx_quantiles(df, "v").collect())


def test_grouped_exact_quantile_matches_numpy_on_skewed_groups(spark):
    np = pytest.importorskip("numpy")
    from spokewise.functions.quantiles import grouped_exact_quantile

    rng = np.random.default_rng(9)
    # One hot group with most rows, a few small ones, one of a single value.
    groups = {"hot": rng.normal(12, 4, 30000), "a": rng.normal(5, 1, 40), "b": rng.integers(0, 3, 9).astype(float), "c": np.array([4.0])}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r.v for r in grouped_exact_quantile(df, ["g"], "v", 0.5, small=1000, accuracy=1000).collect()}
    for g, xs in groups.items():
        assert got[g] == pytest.approx(float(np.median(xs)), abs=1e-9)
