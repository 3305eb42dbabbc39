"""Tables that show how the weather model fits, from made-up scores with answers worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from spokewise.operators import weather_model as wm
from spokewise.sources import weather as weather_src

SCORES = (
    "date date, trips bigint, predicted_nls double, resid double, max_temperature double, precipitation double, snow_depth double,"
    " weekday boolean, holiday boolean"
)


@pytest.fixture(scope="module")
def scores(spark):
    rows = []

    def days(n, trips, temperature, rain, snow, weekday=True, holiday=False):
        for i in range(n):
            date = dt.date(2014, 1, 1) + dt.timedelta(days=len(rows))
            rows.append((date, trips + i, float(trips), float(i), temperature, rain, snow, weekday, holiday))

    days(3, 100, 47.0, 0.0, 0.0)
    days(4, 50, -3.0, 0.0, 0.0)
    days(2, 70, 52.0, 0.0, 0.0)  # too few for a band
    days(3, 80, 47.0, 0.0, 0.0, weekday=False)
    days(3, 80, 47.0, 0.0, 0.0, holiday=True)
    days(3, 80, 47.0, 0.0, None)
    days(3, 30, 70.0, 0.3, 0.0)
    days(3, 20, 70.0, 2.5, 0.0)  # beyond the last band
    days(3, 10, 20.0, 0.1, 4.0)
    days(3, 15, 20.0, None, -9999.0)
    return spark.createDataFrame(rows, SCORES)


def test_bands(scores):
    def found(df):
        return {r[0]: tuple(r)[1:] for r in df.collect()}

    temperature = wm.trips_by_temperature(scores)
    assert found(temperature) == {45.0: (101.0, 47.0, 100.0, 3), -5.0: (51.5, -3.0, 50.0, 4)}
    rain = wm.trips_by_precipitation(scores)
    assert found(rain) == {"[0.2,0.4)": (31.0, pytest.approx(0.3), 30.0, 3), None: (21.0, 2.5, 20.0, 3)}
    snow = wm.trips_by_snow_depth(scores)
    assert found(snow) == {"[0,0.001)": (51.5, 0.0, 50.0, 4), "[3,6)": (11.0, 4.0, 10.0, 3), None: (16.0, -9999.0, 15.0, 3)}
    long = {(r.factor, r.band, r.variable): (r.average, r.value) for r in wm.long_bands(temperature, rain, snow).collect()}
    assert len(long) == 14
    assert long["temperature", "-5", "actual"] == (-3.0, 51.5) and long["temperature", "45", "predicted"] == (47.0, 100.0)
    assert long["precipitation", None, "actual"] == (2.5, 21.0) and long["snow_depth", "[3,6)", "predicted"] == (4.0, 10.0)


def test_residual_histogram(spark):
    df = spark.createDataFrame([(-1500.0,), (-0.5,), (0.0,), (999.9,), (1000.0,), (None,)], "resid double")
    assert dict(wm.residual_histogram(df).collect()) == {-2000.0: 1, -1000.0: 1, 0.0: 2, 1000.0: 1}


def test_trailing_series(scores):
    trailing = wm.trailing_actual_vs_predicted(scores, 3)
    rows = trailing.orderBy("date").collect()
    assert [tuple(r)[1:] for r in rows[:4]] == [(None, None), (None, None), (303.0, 300.0), (253.0, 250.0)]
    long = {(r.date, r.variable): r.value for r in wm.long_series(trailing).collect()}
    assert len(long) == 2 * len(rows) and long[rows[0].date, "actual"] is None and long[rows[2].date, "predicted"] == 300.0


def test_temperature_response(spark):
    found = {r[0]: r[1] for r in wm.temperature_response(spark, wm.START).collect()}
    assert len(found) == 101
    for t in (0, 40, 100):
        want = np.exp(sum(wm.START[:3])) + wm.START[3] / (1 + np.exp(-(t - wm.START[6]) / wm.START[7]))
        assert found[t] == pytest.approx(want)


def test_fit_summary(spark):
    """Days made up from known parameters, with noise of 50 trips."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        date, t = dt.date(2014, 1, 1) + dt.timedelta(days=i), 55 + 25 * np.sin(i / 58) + rng.normal(0, 5)
        y = np.exp(9.5 + 0.4 * (i % 7 < 5) + 0.5 * (date > dt.date(2015, 8, 25))) + 20000 / (1 + np.exp(-(t - 15 * (i % 4 == 0) - 1.5 * (i % 5) - 50) / 12))
        rows.append((date, float(y + rng.normal(0, 50)), float(t), float(i % 4 == 0), float(i % 5), i % 7 < 5))
    schema = "date date, trips double, max_temperature double, precipitation double, snow_depth double, weekday_non_holiday boolean"
    summary = wm.fit_weather_model(spark.createDataFrame(rows, schema)).summary(spark).collect()
    assert {r.term for r in summary} >= set(wm.TERMS)
    errors = {r.term: r.std_error for r in summary}
    assert 0 < errors["weather_scurve_center"] < 1 and 0 < errors["const"] < 0.1
    assert summary[0].rmse == pytest.approx(50, rel=0.1)


def test_exported_weather_reads_back(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2015, 1, 2), 5, None), (dt.date(2015, 1, 1), 3, 0.25)], "date date, trips bigint, snowfall double")
    weather_src.export_weather(df, str(tmp_path / "out"))
    back = spark.read.schema(df.schema).option("header", True).csv(str(tmp_path / "out"))
    assert sorted(back.collect()) == sorted(df.collect())
