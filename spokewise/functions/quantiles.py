"""Quantiles of a numeric column, exact or approximate, computed across the cluster.

The exact method never sorts or buffers the whole column in one task:

1. count the values and find, for each needed order statistic, a bracket of
   values from an approximate quantile sketch with a known rank error;
2. count the values below each bracket, and group the values inside each
   bracket by value (a bracket holds a small, bounded share of the data);
3. a running count over each bracket's distinct values gives the exact
   order statistic, which the interpolation formula combines.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.sources.tables import bounded_broadcast

DEFAULT_PROBS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
SCHEMA = "prob double, value double"


def _accuracy(n: int) -> int:
    # Wider sketches for bigger inputs keep each bracket near a million values.
    return int(max(10_000, min(n // 250_000, 1_000_000)))


def exact_quantiles(df: DataFrame, col: str, probs=DEFAULT_PROBS) -> DataFrame:
    """Interpolated quantiles: with sorted x1..xn and h = (n - 1)p, x[h] + frac(h)·(x[h+1] - x[h])."""
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return spark.createDataFrame([(float(p), None) for p in probs], SCHEMA)
    plan = []
    for p in probs:
        h = (n - 1) * p
        k = math.floor(h)
        plan.append((p, k + 1, min(k + 2, n), h - k))
    ranks = sorted({r for _, a, b, _ in plan for r in (a, b)})
    acc = _accuracy(n)
    slack = 2.0 * n / acc + 1
    qs = []
    for r in ranks:
        qs += [min(max((r - slack) / n, 0.0), 1.0), min(max((r + slack) / n, 0.0), 1.0)]
    bounds = vals.agg(F.percentile_approx("v", qs, acc).alias("q")).first()["q"]
    brackets = {r: (bounds[2 * i], bounds[2 * i + 1]) for i, r in enumerate(ranks)}

    below = vals.agg(
        *[F.count_if(F.col("v") < lo).alias(f"b{r}") for r, (lo, _) in brackets.items()]
    ).first()
    targets = F.array(
        *[
            F.struct(F.lit(r).alias("r"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
            for r, (lo, hi) in brackets.items()
        ]
    )
    inside = (
        vals.select("v", F.explode(F.filter(targets, lambda t: F.col("v").between(t["lo"], t["hi"]))).alias("t"))
        .groupBy(F.col("t.r").alias("r"), "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    need = F.create_map(*[x for r in brackets for x in (F.lit(r), F.lit(r - below[f"b{r}"]))])
    run = Window.partitionBy("r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        inside.withColumn("cum", F.sum("c").over(run))
        .filter(F.col("cum") >= need[F.col("r")])
        .groupBy("r")
        .agg(F.min("v").alias("v"))
        .collect()
    )
    at = {row["r"]: row["v"] for row in found}
    rows = [(float(p), at[a] + frac * (at[b] - at[a])) for p, a, b, frac in plan]
    return spark.createDataFrame(rows, SCHEMA)


def approx_quantiles(df: DataFrame, col: str, probs=DEFAULT_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles; the rank error is at most n / accuracy."""
    q = df.agg(F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("q"))
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probs]).alias("prob"),
                F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("double"), len(probs))).alias("value"),
            )
        )
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value, as GROUP BY does."""
    r = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__k_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"__k_{k}" for k in keys])


def grouped_exact_quantile(
    df: DataFrame, keys: list[str], col: str, prob: float, small: int = 100_000, accuracy: int = 100_000
) -> DataFrame:
    """Exact interpolated quantile of ``col`` per group, without buffering a large group in one task.

    A group of at most ``small`` values is examined whole. A larger group is
    bracketed by an approximate sketch (rank error at most n / accuracy), and
    only values inside the bracket are kept distinct; values below or above
    it collapse to one counted row each. So one task sees a bounded share of
    any group, however skewed the keys. NULL keys form groups of their own.
    Returns ``keys + [col]``.
    """
    gk = F.to_json(F.struct(*[F.col(k) for k in keys]))
    v = df.select(gk.alias("gk"), F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    names = df.select(gk.alias("gk"), *keys).distinct()
    n = F.col("n")
    sizes = bounded_broadcast(
        v.groupBy("gk").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
        )
    )
    big = sizes.filter(n > small).select("gk")
    if big.limit(1).count():
        delta = 2.0 / accuracy + 1.0 / small
        qs = [max(prob - delta, 0.0), min(prob + delta, 1.0)]
        sketch = (
            v.join(F.broadcast(big), "gk")
            .groupBy("gk")
            .agg(F.percentile_approx("v", qs, accuracy).alias("br"))
        )
        sizes = bounded_broadcast(
            sizes.join(sketch, "gk", "left").select(
                "gk", "n",
                F.coalesce(F.col("br")[0], F.col("lo")).alias("lo"),
                F.coalesce(F.col("br")[1], F.col("hi")).alias("hi"),
            )
        )
    stats = sizes.select(
        "gk", "lo", "hi",
        (F.floor((n - 1) * F.lit(prob)) + 1).alias("r1"),
        F.least(F.floor((n - 1) * F.lit(prob)) + 2, n).alias("r2"),
        ((n - 1) * F.lit(prob) - F.floor((n - 1) * F.lit(prob))).alias("frac"),
    )
    inf = float("inf")
    folded = F.when(F.col("v") < F.col("lo"), F.lit(-inf)).when(F.col("v") > F.col("hi"), F.lit(inf)).otherwise(F.col("v"))
    counts = (
        v.join(F.broadcast(stats.select("gk", "lo", "hi")), "gk")
        .groupBy("gk", folded.alias("b"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    run = Window.partitionBy("gk").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("reach", F.sum("c").over(run)).join(
        F.broadcast(stats.select("gk", "r1", "r2", "frac")), "gk"
    )
    picked = ranked.groupBy("gk").agg(
        F.min(F.when(F.col("reach") >= F.col("r1"), F.col("b"))).alias("x1"),
        F.min(F.when(F.col("reach") >= F.col("r2"), F.col("b"))).alias("x2"),
        F.first("frac").alias("frac"),
    )
    return picked.join(names, "gk").select(
        *keys, (F.col("x1") + F.col("frac") * (F.col("x2") - F.col("x1"))).alias(col)
    )


def grouped_quantiles(df: DataFrame, keys: list[str], col: str, probs: dict[str, float], count: str) -> DataFrame:
    """Exact interpolated quantiles of ``col`` for any number of groups, and the number of values in each.

    ``probs`` maps result columns to probabilities. Equal values are counted
    first. Counts per range of values, each about one per cent wide, show in which
    range an order statistic lies, and only that range is sorted by value. So
    neither the table of groups nor a group that holds most rows has to fit one
    task. NULL values are left out, NULL keys form groups of their own.
    """
    gk = F.struct(*keys)
    v = F.col(col).cast("double")
    span = F.signum("v") * F.floor(F.log1p(F.abs("v")) * 100)
    values = df.select(gk.alias("gk"), v.alias("v")).filter(F.col("v").isNotNull()).groupBy("gk", "v").agg(F.count("*").alias("n")).withColumn("span", span)
    group = Window.partitionBy("gk")
    spans = values.groupBy("gk", "span").agg(F.sum("n").alias("n")).withColumns({
        "total": F.sum("n").over(group),
        "below": F.sum("n").over(group.orderBy("span").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"),
    })
    wanted = []
    for i, p in enumerate(probs.values()):
        h = (F.col("total") - 1) * F.lit(float(p))
        for side, rank in enumerate((F.floor(h) + 1, F.least(F.floor(h) + 2, F.col("total")))):
            wanted.append(F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), (rank - F.col("below")).alias("rank"), (h - F.floor(h)).alias("part")))
    hit = F.filter(F.array(*wanted), lambda w: (w["rank"] > 0) & (w["rank"] <= F.col("n")))
    targets = spans.select("gk", "span", "total", hit.alias("wanted")).filter(F.size("wanted") > 0)
    reach = F.sum("n").over(Window.partitionBy("gk", "span").orderBy("v"))
    met = F.filter("wanted", lambda w: (w["rank"] <= F.col("reach")) & (w["rank"] > F.col("reach") - F.col("n")))
    found = values.join(targets, ["gk", "span"]).withColumn("reach", reach).select("gk", "total", "v", F.explode(met).alias("w"))

    def at(i: int, side: int, value) -> F.Column:
        return F.max(F.when((F.col("w.i") == i) & (F.col("w.side") == side), value))

    stats = [
        (at(i, 0, F.col("v")) + at(i, 0, F.col("w.part")) * (at(i, 1, F.col("v")) - at(i, 0, F.col("v")))).alias(name)
        for i, name in enumerate(probs)
    ]
    out = found.groupBy("gk").agg(F.max("total").alias(count), *stats)
    return out.select("gk.*", count, *probs)
