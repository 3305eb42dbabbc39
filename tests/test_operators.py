"""Operators on small hand-made tables: the laws each one must keep."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise.operators import delay_model, demand, fleet, routes, stations
from spokewise.operators import weather_model as wm
from spokewise.sources import routes as route_src
from spokewise.sources import weather as weather_src
from spokewise.sources.stations import RejectedLoad, official_station_load

TRIP_SCHEMA = "id bigint, bike_id int, start_time timestamp_ntz, stop_time timestamp_ntz, start_station_id string, end_station_id string"


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_transfers_law(spark):
    # One bike rides A to B, B to C, then D to A: two drop-offs, one transfer.
    trips = spark.createDataFrame(
        [
            (1, 7, ts("2015-01-01 08:00"), ts("2015-01-01 08:10"), "A", "B"),
            (2, 7, ts("2015-01-01 09:00"), ts("2015-01-01 09:10"), "B", "C"),
            (3, 7, ts("2015-01-01 10:00"), ts("2015-01-01 10:10"), "D", "A"),
            (4, None, ts("2015-01-01 10:00"), ts("2015-01-01 10:10"), "D", "A"),
        ],
        TRIP_SCHEMA,
    )
    drops = fleet.bike_next_trip(trips)
    assert drops.count() == 2
    counts = fleet.station_transfers(drops)
    assert fleet.transfer_rate(counts).first().frac == pytest.approx(0.5)
    by = {r.end_station_id: (r.total_drop_offs, r.transported_to_other_station) for r in counts.collect()}
    assert by == {"B": (1, 0), "C": (1, 1)}


def test_transfer_rate_without_drop_offs_is_null(spark):
    empty = spark.createDataFrame([], "end_station_id string, total_drop_offs bigint, transported_to_other_station bigint")
    assert fleet.transfer_rate(empty).first().frac is None


def test_rolling_distinct_law(spark):
    presence = spark.createDataFrame(
        [(dt.date(2015, 1, 1), "S1"), (dt.date(2015, 3, 1), None)], "date date, station_id string"
    )
    out = {r.date: r.stations for r in fleet.rolling_distinct(presence, "station_id", "2014-12-30", "2015-03-05", 28, "stations").collect()}
    assert dt.date(2014, 12, 31) not in out
    assert out[dt.date(2015, 1, 1)] == 1 and out[dt.date(2015, 1, 28)] == 1
    assert dt.date(2015, 1, 29) not in out
    assert out[dt.date(2015, 3, 1)] == 0


def test_rolling_distinct_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    base = dt.date(2015, 1, 1)
    rows = {(base + dt.timedelta(days=int(d)), f"S{int(k)}") for d, k in zip(rng.integers(0, 120, 400), rng.integers(0, 30, 400))}
    presence = spark.createDataFrame(sorted(rows), "date date, station_id string")
    got = {r.date: r.n for r in fleet.rolling_distinct(presence, "station_id", "2015-01-01", "2015-05-30", 28).collect()}
    for i in range(150):
        d = base + dt.timedelta(days=i)
        inside = {k for day, k in rows if d - dt.timedelta(days=27) <= day <= d}
        if inside:
            assert got[d] == len(inside)
        else:
            assert d not in got


def test_trailing_sum_law(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 1) + dt.timedelta(days=i), 1) for i in range(29)], "date date, trips bigint")
    got = [r.monthly for r in demand.trailing_daily_trips(df).orderBy("date").collect()]
    assert got == [None] * 27 + [28, 28]


def test_segment_traffic_directions(spark):
    pairs = spark.createDataFrame([("A", "B", 3), ("A", "C", 2), ("B", "A", 4), ("A", "A", 9)], "start_station_id string, end_station_id string, count bigint")
    seg = ("1.000000", "2.000000", "1.000000", "3.000000")
    legs = spark.createDataFrame(
        [("A", "B", *seg), ("A", "C", *seg), ("B", "A", seg[2], seg[3], seg[0], seg[1]), ("A", "A", *seg)],
        "start_station_id string, end_station_id string, start_latitude string, start_longitude string, end_latitude string, end_longitude string",
    ).select("start_station_id", "end_station_id", *[F.col(c).cast("decimal(9,6)") for c in ("start_latitude", "start_longitude", "end_latitude", "end_longitude")])
    assert sorted(r.total for r in routes.segment_traffic(pairs, legs).collect()) == [4, 5]


def _trip_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "start_station_id string, start_station_name string, start_latitude decimal(18,15), start_longitude decimal(18,15), "
        "end_station_id string, end_station_name string, end_latitude decimal(18,15), end_longitude decimal(18,15)",
    )


def test_inference_weights(spark):
    from decimal import Decimal as D

    rows = [("X", "A", D("40.70001"), D("-74"), "L", "listed", D("40"), D("-74"))] * 100
    rows += [("X", "B", D("40.71001"), D("-74"), "L", "listed", D("40"), D("-74")),
             ("X", "B", D("40.71002"), D("-74"), "L", "listed", D("40"), D("-74"))]
    trips = _trip_rows(spark, rows)
    official = spark.createDataFrame([("L", "listed", 40.0, -74.0, "website")], "normalized_id string, name string, latitude double, longitude double, data_source string")
    distinct = stations.infer_stations(trips, official).collect()
    weighted = stations.infer_stations(trips, official, weight="trips").collect()
    assert [(r.normalized_id, r.name, r.latitude) for r in distinct] == [("X", "B", 40.71)]
    assert [(r.normalized_id, r.name, r.latitude) for r in weighted] == [("X", "A", 40.7)]


def test_upsert_is_idempotent_and_null_wins(spark):
    cols = "normalized_id string, name string, latitude double, longitude double, data_source string"
    existing = spark.createDataFrame([("1", "one", 1.0, 1.0, "website"), ("2", "two", 2.0, 2.0, "website")], cols)
    incoming = spark.createDataFrame([("2", None, 2.5, 2.5, "trips_data"), ("3", "three", 3.0, 3.0, "trips_data")], cols)
    once = stations.upsert_stations(existing, incoming)
    twice = stations.upsert_stations(once, incoming)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    by = {r.normalized_id: r for r in once.collect()}
    assert by["2"].name is None and by["2"].data_source == "trips_data" and by["1"].name == "one"


def test_official_list_rejects_repeated_ids(spark):
    df = spark.createDataFrame([("1", "a", 1.0, 1.0), ("1", "b", 2.0, 2.0)], "id string, name string, latitude double, longitude double")
    with pytest.raises(RejectedLoad):
        official_station_load(df)


def test_weather_marker_only_in_wind_and_repeated_dates(spark):
    cols = "station_id string, station_name string, date date, average_wind_speed double, precipitation double, snowfall double, snow_depth double, max_temperature double, min_temperature double"
    df = spark.createDataFrame([("s", "n", dt.date(2015, 1, 1), -9999.0, 0.0, None, -9999.0, 30.0, 20.0)], cols)
    r = weather_src.weather_load(df).first()
    assert r.average_wind_speed is None and r.snow_depth == -9999.0 and r.snowfall is None
    with pytest.raises(RejectedLoad):
        weather_src.weather_load(df.unionByName(df))


def test_directions_segments(spark):
    # Made-up directions response: two steps of 3 and 2 points, and an empty route.
    resp = ('{"routes":[{"legs":[{"steps":['
            '{"polyline":{"points":"_p~iF~ps|U_ulLnnqC"},"duration":{"value":100}},'
            '{"polyline":{"points":"_p~iF~ps|U_ulLnnqC_mqNvxq`@"},"duration":{"value":30}}]}]}],"status":"OK"}')
    rows = [("A", "B", ts("2016-01-01 00:00"), resp), ("A", "B", ts("2015-01-01 00:00"), '{"routes":[],"status":"ZERO_RESULTS"}'),
            ("C", "D", ts("2016-01-01 00:00"), '{"routes":[],"status":"ZERO_RESULTS"}')]
    df = spark.createDataFrame(rows, "start_station_id string, end_station_id string, fetched_at timestamp_ntz, response string")
    segs = route_src.directions_to_legs(df).orderBy("number").collect()
    assert [s.number for s in segs] == [1, 2, 3]
    assert segs[0].duration == pytest.approx(100.0)
    assert segs[1].duration + segs[2].duration == pytest.approx(30.0)


def test_delay_model_matches_numpy(spark):
    rng = np.random.default_rng(5)
    n = 400
    male = rng.integers(0, 2, n)
    age = rng.integers(18, 70, n)
    miles = rng.uniform(0.5, 3, n)
    diff = 30 + 20 * male + 1.5 * age + 40 * miles + rng.normal(0, 25, n)
    df = spark.createDataFrame(
        [(int(i), "male" if m else "female", int(a), float(d), float(x)) for i, m, a, d, x in zip(range(n), male, age, miles, diff)],
        "trip_id bigint, gender string, age int, distance_in_miles double, difference double",
    )
    fit = {r.term: r for r in delay_model.fit_delay_model(df).collect()}
    X = np.column_stack([np.ones(n), male, age, miles])
    beta, *_ = np.linalg.lstsq(X, diff, rcond=None)
    for t, b in zip(delay_model.TERMS, beta):
        assert fit[t].estimate == pytest.approx(b, rel=1e-8)
    assert 0 < fit["age"].p_value < 1e-6 and fit["age"].n == n


def test_t_distribution_tail():
    # Two-sided 5% point of Student's t with 10 degrees of freedom is 2.228139.
    assert delay_model.t_two_sided_p(2.228139, 10) == pytest.approx(0.05, abs=1e-6)


def test_weather_model_start_value_law(spark):
    days = spark.createDataFrame(
        [(dt.date(2015, 9, 1), 1, 40.0, 0.0, 0.0, True, False, True), (dt.date(2015, 8, 1), 1, 40.0, 0.0, 0.0, False, False, False)],
        "date date, trips bigint, max_temperature double, precipitation double, snow_depth double, weekday boolean, holiday boolean, weekday_non_holiday boolean",
    )
    got = {r.date: r.predicted_nls for r in wm.score_weather(days, wm.START).collect()}
    assert got[dt.date(2015, 9, 1)] == pytest.approx(72374.14, abs=0.01)
    assert got[dt.date(2015, 8, 1)] == pytest.approx(20603.08, abs=0.01)


def test_weather_model_recovers_planted_parameters(spark):
    rng = np.random.default_rng(2)
    planted = [9.5, 0.4, 0.5, 20000.0, -15.0, -1.5, 50.0, 12.0]
    rows = []
    for i in range(900):
        d = dt.date(2014, 1, 1) + dt.timedelta(days=i)
        w = d.weekday() < 5
        t = 55 + 25 * np.sin(i / 58.0) + rng.normal(0, 5)
        p = max(0.0, rng.normal(0, 0.3))
        s = max(0.0, rng.normal(-2, 2))
        c, bw, be, bW, bp, bs, ctr, wd = planted
        y = np.exp(c + bw * w + be * (d > dt.date(2015, 8, 25))) + bW / (1 + np.exp(-(t + bp * p + bs * s - ctr) / wd))
        rows.append((d, float(round(y + rng.normal(0, 50))), float(t), float(p), float(s), bool(w)))
    daily = spark.createDataFrame(rows, "date date, trips double, max_temperature double, precipitation double, snow_depth double, weekday_non_holiday boolean")
    fit = wm.fit_weather_model(daily)
    assert fit.converged
    for got, want in zip(fit.theta, planted):
        assert got == pytest.approx(want, rel=0.05)


def test_station_fits_flag_short_series(spark):
    rows = [(f"S{k}", dt.date(2014, 1, 1) + dt.timedelta(days=i), 5, 50.0, 0.0, 0.0, 2, False) for k, n in (("a", 10),) for i in range(n)]
    df = spark.createDataFrame(rows, "station_id string, date date, trips bigint, max_temperature double, precipitation double, snow_depth double, dow int, holiday boolean")
    out = wm.fit_station_weather_models(df).collect()
    assert len(out) == len(wm.TERMS) and not any(r.converged for r in out) and all(r.n == 10 for r in out)


def test_speed_by_cohort_medians_with_null_buckets(spark):
    from spokewise.operators import speed

    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        bucket = None if i % 3 == 0 else "<1 mile"
        rows.append((bucket, "male", "[25,30)", float(rng.normal(60, 20)), float(rng.normal(9, 2)), 300.0, 27))
    df = spark.createDataFrame(rows, "distance_bucket string, gender string, age_bucket string, difference double, trip_mph double, expected_duration double, age int")
    got = {r.distance_bucket: r for r in speed.speed_by_cohort(df, min_count=100).collect()}
    for b in (None, "<1 mile"):
        xs = [r for r in rows if r[0] == b]
        assert got[b]["count"] == len(xs)
        assert got[b].median_diff == pytest.approx(float(np.median([r[3] for r in xs])))
        assert got[b].median_mph == pytest.approx(float(np.median([r[4] for r in xs])))


def test_trailing_sum_is_null_when_a_window_value_is_null(spark):
    rows = [(dt.date(2015, 1, 1) + dt.timedelta(days=i), None if i == 30 else 1.0) for i in range(60)]
    df = spark.createDataFrame(rows, "date date, v double")
    got = [r.v for r in demand.trailing_sum(df, "v", "date", 28).orderBy("date").collect()]
    assert got[27] == 28 and got[29] == 28
    assert all(x is None for x in got[30:58]) and got[58] == 28


def test_next_trip_with_one_hot_bike_across_many_partitions(spark):
    # Made-up chain: bike 1 holds most trips, so it spans many range partitions.
    rng = np.random.default_rng(8)
    rows = []
    start = dt.datetime(2015, 1, 1)
    for i in range(3000):
        bike = 1 if i % 10 else int(rng.integers(2, 30))
        t = start + dt.timedelta(minutes=int(rng.integers(0, 500000)))
        rows.append((i, bike, t, t + dt.timedelta(minutes=10), f"S{rng.integers(0, 20)}", f"S{rng.integers(0, 20)}"))
    rows.append((5000, 1, rows[5][2], rows[5][3], "TIE", "TIE"))  # equal start time, larger id
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {r.id: (r.next_start_station_id, r.next_start_time) for r in fleet.bike_next_trip(trips, chunks=13).collect()}
    want = {}
    for bike in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == bike), key=lambda r: (r[2], r[0]))
        for a, b in zip(seq, seq[1:]):
            want[a[0]] = (b[4], b[2])
    assert got == want


def test_next_trip_keeps_bikes_apart_at_any_date(spark):
    # Made-up mistyped years: such a trip is still its own bike's next one, in whichever chunk it lies.
    days = [dt.datetime(2015, 1, d) for d in range(1, 21)]
    starts = [(bike, t) for bike in (1, 2, 3) for t in [*days, dt.datetime(9015, 1, 1)]]
    rows = [(i, bike, t, t, f"S{i}", "E") for i, (bike, t) in enumerate(starts)]
    got = {r.id: r.next_start_station_id for r in fleet.bike_next_trip(spark.createDataFrame(rows, TRIP_SCHEMA), chunks=9).collect()}
    assert got == {a[0]: b[4] for a, b in zip(rows, rows[1:]) if a[1] == b[1]}


@pytest.mark.parametrize("per_day", [10, 100])
def test_weather_fit_finds_planted_parameters(per_day):
    """Days made up from known parameters, without noise."""
    rng = np.random.default_rng(5)
    n = 900
    days = pd.DataFrame({
        "date": pd.date_range("2014-06-01", periods=n), "weekday_non_holiday": rng.random(n) < 0.7,
        "max_temperature": rng.uniform(15, 95, n), "precipitation": rng.exponential(0.1, n), "snow_depth": rng.exponential(0.3, n),
    })
    planted = [np.log(per_day / 3), 0.4, 0.6, per_day / 2, -12.0, -1.5, 52.0, 10.0]
    x = (days["date"] > wm.EXPANSION_DATE).to_numpy()
    z = (days["max_temperature"] + planted[4] * days["precipitation"] + planted[5] * days["snow_depth"] - planted[6]) / planted[7]
    days["trips"] = np.exp(planted[0] + planted[1] * days["weekday_non_holiday"] + planted[2] * x) + planted[3] / (1 + np.exp(-z))
    theta, converged, _, sse, _ = wm.levenberg_marquardt(wm._numpy_sums(days), wm.START)
    assert converged and sse < 1e-6
    np.testing.assert_allclose(theta, planted, rtol=1e-4)
