"""Published trip counts, the station forecast and routes over the street network, on small rows made up for the tests."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

from spokewise.operators.forecast import station_hour_forecast
from spokewise.operators.street_network import network_estimates

TRIP = "id long, start_time timestamp_ntz, start_station_id string, user_type string, gender int, birth_year int"
STATION = "normalized_id string, ntaname string, boroname string"


def test_forecast_uses_earlier_trips_only(spark):
    def run(later):
        past = [("a", dt.datetime(2021, 1, 1, 8) + dt.timedelta(days=d)) for d in range(300)]
        test = [("a", dt.datetime(2021, 12, 31, 23))] + [("a", dt.datetime(2021, 12, 20, h)) for h in later]
        rows = station_hour_forecast(spark.createDataFrame(past + test + [("a", None)], "start_station_id string, start_time timestamp_ntz")).collect()
        return {r.hour: r.predicted for r in rows}

    assert run([]) == run([3, 4, 4])
    assert station_hour_forecast(spark.createDataFrame([], "start_station_id string, start_time timestamp_ntz")).collect() == []


LEG = (
    "start_station_id string, end_station_id string, number int, start_latitude decimal(9,6), start_longitude decimal(9,6), "
    "end_latitude decimal(9,6), end_longitude decimal(9,6), duration double"
)


def test_network_ways_equal_all_pairs_by_brute_force(spark):
    rng = random.Random(5)
    points = [(Decimal(40) + Decimal(i) / 1000, Decimal(-74) + Decimal(j) / 1000) for i in range(4) for j in range(4)]
    legs = []
    for a, b in itertools.permutations("uvwxyz", 2):
        if rng.random() < 0.5:
            way = rng.sample(points, rng.randint(2, 4))
            legs += [(a, b, n, *p, *r, float(rng.randint(0, 90))) for n, (p, r) in enumerate(zip(way, way[1:]), 2)]
    legs.append(("u", "v", 1, *points[0], *points[1], float("nan")))
    best = {(p, p): 0.0 for p in points}
    used = [leg for leg in legs if leg[-1] >= 0]
    for *_, a, b, c, d, seconds in used:
        best[(a, b), (c, d)] = min(seconds, best.get(((a, b), (c, d)), math.inf))
    for via, a, b in itertools.product(points, repeat=3):
        best[a, b] = min(best.get((a, b), math.inf), best.get((a, via), math.inf) + best.get((via, b), math.inf))
    begins, ends = {}, {}
    for start, end in {leg[:2] for leg in used}:
        route = sorted(leg for leg in used if leg[:2] == (start, end))
        begins.setdefault(start, set()).add(route[0][3:5])
        ends.setdefault(end, set()).add(route[-1][5:7])
    expected = {
        (s, e): seconds for s in begins for e in ends
        if s != e and (seconds := min(best[a, b] for a in begins[s] for b in ends[e])) < math.inf
    }
    frame = spark.createDataFrame(legs, LEG)
    by_search, by_joins = (
        {(r[0], r[1]): (r[2], round(r[3], 6)) for r in network_estimates(frame, most).collect()} for most in (10**6, 0)
    )
    assert {k: v[0] for k, v in by_search.items()} == expected
    assert by_search == by_joins
    assert network_estimates(frame.limit(0)).collect() == []
