"""Linear model of time over the route estimate: difference ~ gender + age + distance.

The fit is ordinary least squares by the normal equations. One aggregate
pass collects XᵀX, Xᵀy and the sums for the fit statistics; only a 4×4
system reaches the driver. A second pass computes the residual and total
sums of squares exactly.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = ("(Intercept)", "gendermale", "age", "distance_in_miles")


def _design(df: DataFrame) -> list:
    return [
        F.lit(1.0),
        (F.col("gender") == "male").cast("double"),
        F.col("age").cast("double"),
        F.col("distance_in_miles").cast("double"),
    ]


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom.

    With t = sqrt(df) * tan(u), the density is proportional to cos(u) ** (df - 1).
    It is integrated by Gauss-Legendre quadrature from the observed angle to
    where it has fallen by a factor of exp(50), relative to its first value.
    """
    if math.isnan(t) or df <= 0:
        return float("nan")
    start = math.atan(abs(t) / math.sqrt(df))
    end = math.acos(math.cos(start) * math.exp(-50 / (df - 1))) if df > 1 else math.pi / 2
    nodes, weights = np.polynomial.legendre.leggauss(200)
    angles = start + (end - start) * (nodes + 1) / 2
    relative = np.exp((df - 1) * (np.log(np.cos(angles)) - math.log(math.cos(start))))
    area = float(weights @ relative) * (end - start) / 2
    scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) + math.log(2 / math.sqrt(math.pi))
    return min(1.0, area * math.exp(scale + (df - 1) * math.log(math.cos(start))))


def _independent(xtx: np.ndarray) -> list[int]:
    """Terms that don't follow from those before them, such as gender where all rides have the same."""
    kept: list[int] = []
    scale = np.sqrt(np.diag(xtx))
    scale[scale == 0] = 1
    unit = xtx / np.outer(scale, scale)
    for i in range(len(xtx)):
        rest = unit[i, i]
        if kept:
            rest -= unit[i, kept] @ np.linalg.solve(unit[np.ix_(kept, kept)], unit[kept, i])
        if rest > 1e-10:
            kept.append(i)
    return kept


def fit_delay_model(known: DataFrame) -> DataFrame:
    """Coefficients, standard errors, t and p values, R² and n of the linear delay model.

    A term that follows from the ones before it has no coefficient: its
    statistics are NULL, and the others are fitted without it.
    """
    spark = known.sparkSession
    x = _design(known)
    y = F.col("difference").cast("double")
    p = len(x)
    sums = [F.sum(x[i] * x[j]).alias(f"xx{i}{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(x[i] * y).alias(f"xy{i}") for i in range(p)]
    sums += [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    row = known.agg(*sums).first()
    n = row["n"]
    if not n:
        return spark.createDataFrame(
            [(t, None, None, None, None, None, 0) for t in TERMS],
            "term string, estimate double, std_error double, t_value double, p_value double, r_squared double, n bigint",
        )
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}{j}"]
    xty = np.array([row[f"xy{i}"] for i in range(p)])
    kept = _independent(xtx)
    beta, inverse = np.zeros(p), np.zeros((p, p))
    beta[kept] = np.linalg.solve(xtx[np.ix_(kept, kept)], xty[kept])
    inverse[np.ix_(kept, kept)] = np.linalg.inv(xtx[np.ix_(kept, kept)])
    mean_y = row["sy"] / n
    pred = sum(F.lit(float(b)) * xi for b, xi in zip(beta, x))
    ss = known.agg(
        F.sum(F.pow(y - pred, 2)).alias("rss"), F.sum(F.pow(y - F.lit(mean_y), 2)).alias("tss")
    ).first()
    dof = n - len(kept)
    sigma2 = ss["rss"] / dof if dof > 0 else float("nan")
    cov = sigma2 * inverse
    r2 = 1.0 - ss["rss"] / ss["tss"] if ss["tss"] else float("nan")
    rows = []
    for i, term in enumerate(TERMS):
        if i not in kept:
            rows.append((term, None, None, None, None, float(r2), int(n)))
            continue
        se = math.sqrt(float(cov[i, i])) if cov[i, i] >= 0 else float("nan")
        t = float(beta[i]) / se if se else float("nan")
        rows.append((term, float(beta[i]), se, t, float(t_two_sided_p(t, dof)), float(r2), int(n)))
    return spark.createDataFrame(
        rows,
        "term string, estimate double, std_error double, t_value double, p_value double, r_squared double, n bigint",
    )


def score_delay(known: DataFrame, fit: DataFrame) -> DataFrame:
    """Rides with ``predicted_linear`` from the fitted coefficients."""
    coef = {r["term"]: r["estimate"] for r in fit.collect()}
    x = _design(known)
    pred = sum(F.lit(coef[t]) * xi for t, xi in zip(TERMS, x) if coef[t] is not None)
    return known.select(
        "trip_id", "gender", "age", "distance_in_miles", "difference", pred.alias("predicted_linear")
    )


def delay_error_by(scored: DataFrame, key, min_count: int = 1000) -> DataFrame:
    """Mean actual and predicted difference per group, for groups above ``min_count``."""
    return (
        scored.groupBy(key)
        .agg(
            F.avg("difference").alias("mean_diff"),
            F.avg("predicted_linear").alias("predicted_diff"),
            F.count(F.lit(1)).alias("count"),
        )
        .withColumn("error", F.col("mean_diff") - F.col("predicted_diff"))
        .filter(F.col("count") > min_count)
    )
