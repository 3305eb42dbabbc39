"""Nearest stations, standing bikes, travel-time quartiles and ridership against plain versions on made-up rows."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.functions import geo
from spokewise.functions.quantiles import grouped_quantiles
from spokewise.operators import delay_model, demand, fleet, spatial, stations

TRIPS = "id bigint, bike_id int, start_time timestamp_ntz, stop_time timestamp_ntz, start_station_id string, end_station_id string"
STATIONS = "normalized_id string, name string, latitude double, longitude double, data_source string"


def metres(a, b):
    p, q = np.radians(a), np.radians(b)
    h = np.sin((q[0] - p[0]) / 2) ** 2 + np.cos(p[0]) * np.cos(q[0]) * np.sin((q[1] - p[1]) / 2) ** 2
    return 2 * geo.EARTH_RADIUS_M * np.arcsin(np.sqrt(h))


def test_crosswalk_finds_the_nearest_listed_station(spark):
    """Near and far stations, the date line, the pole, a tie, and one without coordinates."""
    rng = np.random.default_rng(3)
    listed = [(f"L{i:02d}", f"n{i}", float(40.7 + rng.normal() / 50), float(-74 + rng.normal() / 50), "website") for i in range(60)]
    listed += [("B", "tie", 10.0, 20.0, "website"), ("A", "tie", 10.0, 20.0, "website"), ("D", "date line", 0.0, 179.999, "website"), ("X", "nowhere", None, 1.0, "website")]
    seen = [(f"T{i:02d}", "t", float(40.7 + rng.normal() / 30), float(-74 + rng.normal() / 30), "trips_data") for i in range(60)]
    seen += [("T-tie", "t", 10.01, 20.0, "trips_data"), ("T-line", "t", 0.0, -179.999, "trips_data"), ("T-pole", "t", 89.9, 5.0, "trips_data")]
    seen += [("T-south", "t", -89.0, 100.0, "trips_data"), ("T-none", "t", None, None, "trips_data")]
    found = {r.normalized_id: r for r in stations.station_crosswalk(spark.createDataFrame(listed + seen, STATIONS)).collect()}
    assert set(found) == {r[0] for r in seen} - {"T-none"}
    for name, _, lat, lon, _ in seen[:-1]:
        away, nearest = min((metres((lat, lon), (r[2], r[3])), r[0]) for r in listed if r[2] is not None)
        assert (found[name].official_id, found[name].distance_in_meters) == (nearest, pytest.approx(away, abs=1e-5))
    alone = stations.station_crosswalk(spark.createDataFrame(seen, STATIONS)).collect()
    assert len(alone) == len(seen) - 1 and all(r.official_id is None and r.distance_in_meters is None for r in alone)


def test_a_stand_is_spread_over_its_days(spark):
    t = dt.datetime.fromisoformat
    rows = [(1, 7, t("2015-01-01 17:00"), t("2015-01-01 18:00"), "A", "B"), (2, 7, t("2015-01-03 06:00"), t("2015-01-03 07:00"), "B", "C")]
    stock = fleet.station_bike_stock(fleet.bike_next_trip(spark.createDataFrame(rows, TRIPS), ties=fleet.BY_STOP))
    assert {(r.station_id, r.date.day): r.avg_bikes for r in stock.collect()} == {("B", 1): 0.25, ("B", 2): 1.0, ("B", 3): 0.25}


def plain_stock(rows):
    """Standing time per station and day, hour by hour of each stand."""
    out, day = defaultdict(float), dt.timedelta(days=1)
    for bike in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == bike), key=lambda r: (r[2], r[3], r[5], r[4]))
        for a, b in zip(own, own[1:]):
            at = a[3]
            while a[5] == b[4] and at < b[2]:
                until = min(b[2], dt.datetime(at.year, at.month, at.day) + day)
                out[a[5], at.date()] += (until - at) / day
                at = until
    return out


def test_bike_stock_and_gaps_match_plain_versions(spark):
    """Bike ids up to the largest integer, ties, stands over midnight, stands of weeks."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        start = dt.datetime(2015, 1, 1) + dt.timedelta(hours=int(rng.integers(0, 24 * 120)), seconds=int(rng.integers(0, 2)) * 0.5)
        rows.append((i, int(rng.choice([1, 2**28, 2**31 - 1, 5])), start, start + dt.timedelta(minutes=int(rng.integers(0, 90))), f"S{rng.integers(0, 2)}", f"S{rng.integers(0, 2)}"))
    drops = fleet.bike_next_trip(spark.createDataFrame(rows, TRIPS), chunks=7, ties=fleet.BY_STOP)
    want = plain_stock(rows)
    got = {(r.station_id, r.date): r.avg_bikes for r in fleet.station_bike_stock(drops).collect()}
    assert got == {k: pytest.approx(v) for k, v in want.items() if v > 0}
    gaps = fleet.long_gaps(drops, days=2).collect()
    assert len(gaps) == drops.filter("next_start_time > stop_time + interval 2 days").count() > 0
    assert all(r.gap_days == pytest.approx((r.next_start_time - r.stop_time) / dt.timedelta(days=1)) for r in gaps)


def test_quantiles_of_many_groups(spark):
    """One group holds half of the rows; a key is null; values repeat, are negative, and differ by little."""
    rng = np.random.default_rng(8)
    keys = [0 if i % 2 else (None if i % 8 == 0 else int(rng.integers(1, 200))) for i in range(6000)]
    values = [float(v) for v in np.where(rng.random(6000) < 0.3, 100.0, rng.normal(300, 400, 6000).round(3))]
    df = spark.createDataFrame(list(zip(keys, values)) + [(5, None)], "k int, x double")
    probs = {"p25": 0.25, "median": 0.5, "p75": 0.75, "top": 1.0}
    found = {r.k: r for r in grouped_quantiles(df, ["k"], "x", probs, "n").collect()}
    assert set(found) == set(keys)
    for k in set(keys):
        own = [v for key, v in zip(keys, values) if key == k]
        assert found[k].n == len(own)
        assert [found[k][p] for p in probs] == pytest.approx(np.quantile(own, list(probs.values())).tolist())
    law = spark.createDataFrame([(1, float(x)) for x in (100, 200, 300, 1000)], "k int, x double")
    assert tuple(grouped_quantiles(law, ["k"], "x", {"a": 0.25, "b": 0.5, "c": 0.75}, "n").first()) == (1, 4, 175.0, 250.0, 475.0)


def square(gid, x, y, name):
    x, y = float(x), float(y)
    ring = [(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0), (x, y)]
    return gid, name, [[ring]], x, y, x + 1.0, y + 1.0


@pytest.mark.parametrize("broadcast", [True, False])
def test_ridership_counts_every_trip_twice(spark, monkeypatch, broadcast):
    monkeypatch.setattr(spatial, "_layer_bounded", lambda *a: broadcast)
    tracts = spark.createDataFrame(
        [square(1, 0, 0, "west"), square(2, 1, 0, "east")],
        "gid int, ntaname string, geom array<array<array<struct<lon:double,lat:double>>>>, min_lon double, min_lat double, max_lon double, max_lat double",
    )
    known = spark.createDataFrame([("A", "west"), ("B", None)], "normalized_id string, ntaname string")
    t = dt.datetime(2015, 5, 9)
    docked = spark.createDataFrame([(t, "A", "B"), (t, "A", "?"), (None, "A", "A")], "start_time timestamp_ntz, start_station_id string, end_station_id string")
    free = spark.createDataFrame(
        [(t, 0.5, 0.5, 1.5, 0.5), (t, 0.5, 0.5, None, None), (t, 9.0, 9.0, 0.2, 0.9)],
        "start_time timestamp_ntz, start_longitude double, start_latitude double, end_longitude double, end_latitude double",
    )
    found = {(r.month, r.ntaname): tuple(r)[2:] for r in demand.neighbourhood_ridership(docked, free, known, tracts).collect()}
    may = dt.date(2015, 5, 1)
    assert found == {(may, "west"): (4, 1, 2, 1), (may, "east"): (0, 1, 0, 1), (may, None): (1, 3, 1, 1), (None, "west"): (1, 1, 0, 0)}


def test_flows_that_cross_boroughs(spark):
    rows = [("Manhattan", "Manhattan"), ("Manhattan", "Outer Boroughs"), ("Outer Boroughs", "Manhattan"), ("Outer Boroughs", "Outer Boroughs")]
    assert sorted(demand.cross_borough_flows(spark.createDataFrame(rows, "start_boro string, end_boro string")).collect()) == rows[1:3]


def test_long_polylines_decode(spark):
    """A path made up of many short steps."""
    rng = np.random.default_rng(1)
    steps = rng.integers(-400, 400, (3000, 2))

    def number(v):
        v = ~(v << 1) if v < 0 else v << 1
        out = ""
        while v >= 32:
            out, v = out + chr((32 | v & 31) + 63), v >> 5
        return out + chr(v + 63)

    text = "".join(number(int(v)) for step in steps for v in step)
    points = spark.createDataFrame([(text,)], "v string").select(F.expr(geo.decode_polyline_sql("v")).alias("p")).first().p
    np.testing.assert_allclose([(p.lat, p.lon) for p in points], np.cumsum(steps, axis=0) / 1e5)


def rides(spark, genders):
    """Rides made up from difference = 10 + 5 * male + 2 * age + 30 * miles, with a little noise."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        g, age, miles = genders[i % len(genders)], int(rng.integers(20, 60)), float(rng.uniform(0.5, 3))
        rows.append((i, g, age, miles, 10 + 5 * (g == "male") + 2 * age + 30 * miles + float(rng.normal()) / 10))
    return spark.createDataFrame(rows, "trip_id bigint, gender string, age int, distance_in_miles double, difference double")


def test_delay_fit_with_one_gender(spark):
    known = rides(spark, ["male"])
    fit = {r.term: r for r in delay_model.fit_delay_model(known).collect()}
    assert fit["gendermale"].estimate is None and fit["gendermale"].p_value is None
    assert fit["age"].estimate == pytest.approx(2, abs=0.05) and fit["age"].r_squared > 0.99
    scored = delay_model.score_delay(known, delay_model.fit_delay_model(known))
    assert scored.filter("abs(difference - predicted_linear) < 1").count() == 300


def test_delay_scores_and_errors(spark):
    known = rides(spark, ["male", "female", "female"])
    scored = delay_model.score_delay(known, delay_model.fit_delay_model(known))
    assert scored.filter("abs(difference - predicted_linear) < 1").count() == 300
    own = Counter()
    for r in known.collect():
        own[r.gender] += r.difference
    found = {r.gender: r for r in delay_model.delay_error_by(scored, "gender", min_count=150).collect()}
    assert set(found) == {"female"} and found["female"]["count"] == 200
    assert found["female"].mean_diff == pytest.approx(own["female"] / 200)
    assert found["female"].error == pytest.approx(found["female"].mean_diff - found["female"].predicted_diff)
    assert delay_model.delay_error_by(scored, "age", min_count=0).agg(F.sum("count")).first()[0] == 300
