"""Nonlinear model of daily trips against weekday, system expansion and weather.

    trips = exp(const + b_weekday·weekday_non_holiday + b_expansion·[date > 2015-08-25])
          + b_weather / (1 + exp(-(max_temperature + b_precip·precipitation
                                   + b_snow·snow_depth - center) / width))

Fitting is Levenberg–Marquardt least squares. For the system-wide fit every
iteration is one Spark aggregate over the training days that returns JᵀJ
(36 sums), Jᵀr (8) and the squared error; the driver only solves an 8×8
system. Per-station fits run the same iteration in ``applyInPandas``, one
station's days per group (a group is bounded by the calendar).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.demand import trailing_sum
from spokewise.operators.speed import bucketize, interval_labels
from spokewise.sources.tables import cut_lineage

TERMS = (
    "const", "b_weekday", "b_expansion", "b_weather", "b_precip", "b_snow",
    "weather_scurve_center", "weather_scurve_width",
)
# Start values of the descent, in TERMS order.
START = (9.0, 1.0, 1.0, 25000.0, -20.0, -2.0, 40.0, 20.0)
EXPANSION_DATE = "2015-08-25"
TRAIN_FROM = "2013-08-01"
MAX_ITER = 500
# Largest correlation of residuals and derivatives at a minimum.
GRADIENT = 1e-8
MIN_STATION_DAYS = 30

FIT_SCHEMA = "term string, estimate double, converged boolean"


def _inputs(df: DataFrame) -> dict[str, Column]:
    return {
        "w": F.col("weekday_non_holiday").cast("double"),
        "x": (F.col("date") > F.lit(EXPANSION_DATE).cast("date")).cast("double"),
        "t": F.col("max_temperature").cast("double"),
        "p": F.col("precipitation").cast("double"),
        "s": F.col("snow_depth").cast("double"),
        "y": F.col("trips").cast("double"),
    }


def model_column(theta, v: dict[str, Column]) -> tuple[Column, list[Column], Column]:
    """Model value, its Jacobian columns and the s-curve argument at ``theta``."""
    c, bw, be, bW, bp, bs, ctr, wd = (F.lit(float(t)) for t in theta)
    e = F.exp(c + bw * v["w"] + be * v["x"])
    z = (v["t"] + bp * v["p"] + bs * v["s"] - ctr) / wd
    s = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    f = e + bW * s
    g = bW * s * (F.lit(1.0) - s) / wd
    jac = [e, e * v["w"], e * v["x"], s, g * v["p"], g * v["s"], -g, -g * z]
    return f, jac, z


def predict(theta, df: DataFrame) -> Column:
    return model_column(theta, _inputs(df))[0]


def _normal_sums(df: DataFrame, theta) -> tuple[np.ndarray, np.ndarray, float, int]:
    """JᵀJ, Jᵀr, squared error and row count at ``theta``, summed across partitions.

    Each partition reduces its rows to 46 numbers with vectorised NumPy; only
    those partial sums (one row per partition) reach the driver.
    """
    theta = [float(t) for t in theta]
    k = len(TERMS)

    def partial(batches):
        jtj, jtr, sse, n = np.zeros((k, k)), np.zeros(k), 0.0, 0
        for frame in batches:
            if len(frame):
                a, g, e, m = _numpy_sums(frame)(theta)
                jtj, jtr, sse, n = jtj + a, jtr + g, sse + e, n + m
        yield pd.DataFrame({"jtj": [jtj.ravel().tolist()], "jtr": [jtr.tolist()], "sse": [sse], "n": [n]})

    parts = df.mapInPandas(partial, "jtj array<double>, jtr array<double>, sse double, n bigint").collect()
    jtj = sum((np.array(p["jtj"]).reshape(k, k) for p in parts), np.zeros((k, k)))
    jtr = sum((np.array(p["jtr"]) for p in parts), np.zeros(k))
    return jtj, jtr, float(sum(p["sse"] for p in parts)), int(sum(p["n"] for p in parts))


def levenberg_marquardt(sums, theta0, max_iter: int = MAX_ITER):
    """Minimise squared error given ``sums(theta) -> (JᵀJ, Jᵀr, sse, n)``.

    Steps stay within a trust region, which grows and shrinks with how well the
    linear model foretells the error. Parameters are scaled by the largest
    length their derivative column has had, so one whose effect fades for a
    while can't run away. Converged means that no derivative column is
    correlated with the residuals any more, or none are left. Returns (theta, converged, JᵀJ at
    theta, sse, n).
    """
    theta = np.array(theta0, dtype=float)
    jtj, jtr, sse, n = sums(theta)
    if not np.isfinite(sse) or n == 0:
        return theta, False, jtj, sse, n
    scale = np.sqrt(np.maximum(np.diag(jtj), 0))
    scale[scale == 0] = 1.0
    radius = float(np.linalg.norm(scale * theta)) or 1.0

    exact = 1e-18 * sse

    def slope() -> float:
        lengths = np.sqrt(np.maximum(np.diag(jtj), 0))
        return float(np.max(np.abs(jtr) / np.maximum(lengths, 1e-6 * scale)) / max(math.sqrt(sse), 1e-300))

    for _ in range(max_iter):
        if sse <= exact or slope() <= GRADIENT:
            return theta, True, jtj, sse, n
        values, vectors = np.linalg.eigh(jtj / np.outer(scale, scale))
        values = np.maximum(values, 0)
        pull = vectors.T @ (jtr / scale)

        def stretched(damping: float) -> np.ndarray:
            return pull / (values + damping)

        low, high = 1e-12 * max(values.max(), 1e-300), max(float(np.linalg.norm(pull)) / radius, 1e-300)
        if np.linalg.norm(stretched(low)) > radius:
            for _ in range(60):
                middle = math.sqrt(low * max(high, low))
                low, high = (middle, high) if np.linalg.norm(stretched(middle)) > radius else (low, middle)
            low = high
        step = stretched(low)
        expected = float(step @ (2 * pull - values * step))
        candidate = theta + (vectors @ step) / scale
        cjtj, cjtr, csse, _ = sums(candidate)
        gained = (sse - csse) / expected if np.isfinite(csse) and expected > 0 else -1.0
        length = float(np.linalg.norm(step))
        if gained < 0.25:
            radius = length / 4
        elif gained > 0.75:
            radius = max(radius, 2 * length)
        if gained > 1e-4:
            theta, jtj, jtr, sse = candidate, cjtj, cjtr, csse
            scale = np.maximum(scale, np.sqrt(np.maximum(np.diag(jtj), 0)))
        if radius <= 1e-13 * np.linalg.norm(scale * theta):
            break
    return theta, bool(slope() <= 100 * GRADIENT), jtj, sse, n


def training_days(daily: DataFrame) -> DataFrame:
    return daily.filter(
        (F.col("date") >= F.lit(TRAIN_FROM).cast("date"))
        & F.col("trips").isNotNull()
        & F.col("max_temperature").isNotNull()
        & F.col("precipitation").isNotNull()
        & F.col("snow_depth").isNotNull()
        & F.col("weekday_non_holiday").isNotNull()
    ).select("date", "trips", "weekday_non_holiday", "max_temperature", "precipitation", "snow_depth")


class WeatherFit:
    """A fitted weather model: estimates, convergence and training statistics."""

    def __init__(self, theta, converged, jtj, sse, n):
        self.theta = [float(t) for t in theta]
        self.converged = bool(converged)
        self.jtj, self.sse, self.n = jtj, float(sse), int(n)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(t, v, self.converged) for t, v in zip(TERMS, self.theta)], FIT_SCHEMA
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        k = len(TERMS)
        dof = self.n - k
        sigma2 = self.sse / dof if dof > 0 else float("nan")
        try:
            cov = sigma2 * np.linalg.inv(self.jtj)
            se = [math.sqrt(c) if c >= 0 else float("nan") for c in np.diag(cov)]
        except np.linalg.LinAlgError:
            se = [float("nan")] * k
        rmse = math.sqrt(self.sse / self.n) if self.n else float("nan")
        return spark.createDataFrame(
            [(t, v, s, rmse, self.n) for t, v, s in zip(TERMS, self.theta, se)],
            "term string, estimate double, std_error double, rmse double, n bigint",
        )


def fit_weather_model(daily: DataFrame, start=START, max_iter: int = MAX_ITER) -> WeatherFit:
    """System-wide fit on training days; the day table is cached across iterations."""
    train = cut_lineage(training_days(daily))
    theta, ok, jtj, sse, n = levenberg_marquardt(lambda th: _normal_sums(train, th), start, max_iter)
    return WeatherFit(theta, ok, jtj, sse, n)


def coefficients_of(fit: DataFrame) -> list[float]:
    est = {r["term"]: r["estimate"] for r in fit.collect()}
    return [est[t] for t in TERMS]


def score_weather(daily: DataFrame, theta) -> DataFrame:
    """Every day with ``predicted_nls`` and ``resid``; NULL where an input is NULL."""
    pred = predict(theta, daily)
    return daily.select(
        "date", "trips", "max_temperature", "precipitation", "snow_depth", "weekday", "holiday",
        "weekday_non_holiday", pred.alias("predicted_nls"),
    ).withColumn("resid", F.col("trips") - F.col("predicted_nls"))


def temperature_response(spark: SparkSession, theta, lo: int = 0, hi: int = 100) -> DataFrame:
    """Predicted trips at each whole temperature for a dry working day after the expansion."""
    c, bw, be, bW, _, _, ctr, wd = (F.lit(float(t)) for t in theta)
    temp = F.col("id").cast("int")
    pred = F.exp(c + bw + be) + bW / (F.lit(1.0) + F.exp(-(temp - ctr) / wd))
    return spark.range(lo, hi + 1).select(temp.alias("temp"), pred.alias("pred"))


def _numpy_sums(frame: pd.DataFrame):
    w = frame["weekday_non_holiday"].astype(float).to_numpy()
    x = (pd.to_datetime(frame["date"]) > pd.Timestamp(EXPANSION_DATE)).astype(float).to_numpy()
    t = frame["max_temperature"].to_numpy(float)
    p = frame["precipitation"].to_numpy(float)
    s = frame["snow_depth"].to_numpy(float)
    y = frame["trips"].to_numpy(float)

    def sums(theta):
        c, bw, be, bW, bp, bs, ctr, wd = theta
        with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
            e = np.exp(c + bw * w + be * x)
            z = (t + bp * p + bs * s - ctr) / wd
            sc = 1.0 / (1.0 + np.exp(-z))
            f = e + bW * sc
            g = bW * sc * (1 - sc) / wd
            jac = np.stack([e, e * w, e * x, sc, g * p, g * s, -g, -g * z], axis=1)
            r = y - f
            return jac.T @ jac, jac.T @ r, float(r @ r), len(y)

    return sums


def fit_station_weather_models(station_daily: DataFrame, start=START) -> DataFrame:
    """The weather model fitted separately to each start station's days."""
    cols = ["station_id", "date", "trips", "weekday_non_holiday", "max_temperature", "precipitation", "snow_depth"]

    def fit_one(frame: pd.DataFrame) -> pd.DataFrame:
        sid = frame["station_id"].iloc[0]
        n = len(frame)
        if n < MIN_STATION_DAYS:
            est, ok = [None] * len(TERMS), False
        else:
            theta, ok, *_ = levenberg_marquardt(_numpy_sums(frame), start)
            est = [float(v) for v in theta]
        return pd.DataFrame(
            {"station_id": sid, "term": list(TERMS), "estimate": est, "n": n, "converged": bool(ok)}
        )

    # The rows are few but the fits take long, so they are dealt to all cores whatever their size.
    parts = 4 * station_daily.sparkSession.sparkContext.defaultParallelism
    return (
        station_daily.withColumn("weekday_non_holiday", F.col("dow").between(1, 5) & ~F.col("holiday"))
        .filter(
            (F.col("date") >= F.lit(TRAIN_FROM).cast("date"))
            & F.col("trips").isNotNull()
            & F.col("max_temperature").isNotNull()
            & F.col("precipitation").isNotNull()
            & F.col("snow_depth").isNotNull()
        )
        .select(*cols)
        .repartition(parts, "station_id")
        .groupBy("station_id")
        .applyInPandas(fit_one, "station_id string, term string, estimate double, n bigint, converged boolean")
    )


def _bands(scores: DataFrame, cond, key, avg_col: str, avg_name: str) -> DataFrame:
    return (
        scores.filter(cond)
        .groupBy(key)
        .agg(
            F.avg("trips").alias("actual"), F.avg(avg_col).alias(avg_name),
            F.avg("predicted_nls").alias("predicted"), F.count(F.lit(1)).alias("count"),
        )
        .filter(F.col("count") >= 3)
    )


def _working_day() -> F.Column:
    return F.coalesce(F.col("weekday") & ~F.col("holiday"), F.lit(False))


def trips_by_temperature(scores: DataFrame) -> DataFrame:
    """Actual and predicted trips per 5 °F, on dry working days without lying snow."""
    cond = _working_day() & F.coalesce((F.col("precipitation") == 0) & (F.col("snow_depth") == 0), F.lit(False))
    key = (F.floor(F.col("max_temperature") / 5) * 5).cast("double").alias("temperature_bucket")
    return _bands(scores, cond, key, "max_temperature", "avg_max_temperature")


def trips_by_precipitation(scores: DataFrame) -> DataFrame:
    """Actual and predicted trips per band of precipitation, on warm working days without lying snow."""
    cond = _working_day() & F.coalesce((F.col("snow_depth") == 0) & (F.col("max_temperature") >= 60), F.lit(False))
    breaks = (0, 0.001, 0.2, 0.4, 0.6, 0.8, 1, 2)
    key = bucketize(F.col("precipitation"), breaks, interval_labels(breaks)).alias("precip_bucket")
    return _bands(scores, cond, key, "precipitation", "avg_precip")


def trips_by_snow_depth(scores: DataFrame) -> DataFrame:
    """Actual and predicted trips per band of snow depth, on cold working days."""
    cond = _working_day() & F.coalesce(F.col("max_temperature") < 40, F.lit(False))
    breaks = (0, 0.001, 3, 6, 9, 12, 60)
    key = bucketize(F.col("snow_depth"), breaks, interval_labels(breaks)).alias("snow_bucket")
    return _bands(scores, cond, key, "snow_depth", "avg_snow_depth")


def residual_histogram(scores: DataFrame, width: float = 1000.0) -> DataFrame:
    """Days per range of ``width`` trips by which the model was wrong."""
    start = (F.floor(F.col("resid") / width) * width).cast("double").alias("bin_start")
    return scores.filter(F.col("resid").isNotNull()).groupBy(start).agg(F.count(F.lit(1)).alias("count"))


def trailing_actual_vs_predicted(scores: DataFrame, k: int = 28) -> DataFrame:
    """Actual and predicted trips of the ``k`` rows up to each day."""
    s = scores.select("date", F.col("trips").cast("double").alias("actual"), F.col("predicted_nls").alias("predicted"))
    return trailing_sum(trailing_sum(s, "actual", "date", k), "predicted", "date", k).select("date", "actual", "predicted")


def long_series(trailing: DataFrame) -> DataFrame:
    """One row per date and series, for plotting."""
    return trailing.unpivot("date", ["actual", "predicted"], "variable", "value")


def long_bands(temperature: DataFrame, precipitation: DataFrame, snow_depth: DataFrame) -> DataFrame:
    """One row per weather band and series ('actual' or 'predicted')."""
    factors = {
        "temperature": (temperature, F.col("temperature_bucket").cast("int").cast("string"), "avg_max_temperature"),
        "precipitation": (precipitation, F.col("precip_bucket"), "avg_precip"),
        "snow_depth": (snow_depth, F.col("snow_bucket"), "avg_snow_depth"),
    }
    parts = [
        df.select(F.lit(name).alias("factor"), band.alias("band"), F.col(average).alias("average"), "actual", "predicted")
        for name, (df, band, average) in factors.items()
    ]
    return parts[0].union(parts[1]).union(parts[2]).unpivot(["factor", "band", "average"], ["actual", "predicted"], "variable", "value")
