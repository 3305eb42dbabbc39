"""Rider speed against the route estimate, for commute trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.calendar import HOLIDAYS, is_holiday, is_rush_hour
from spokewise.functions.geo import METRES_PER_MILE
from spokewise.functions.quantiles import grouped_exact_quantile, join_null_safe
from spokewise.sources.tables import bounded_broadcast

# Left-closed bucket edges and labels of the speed reports.
EXPECTED_BREAKS = (0, 300, 600, 900, 1200, 4500)
EXPECTED_LABELS = (
    "Expected <5 minutes", "Expected 5–10 minutes", "Expected 10–15 minutes",
    "Expected 15–20 minutes", "Expected ≥20 minutes",
)
AGE_BREAKS = (0, 22, 25, 30, 35, 40, 45, 50, 60, 100)
DISTANCE_BREAKS = (0, 1, 1.5, 2, 20)
DISTANCE_LABELS = ("<1 mile", "1–1.5 miles", "1.5–2 miles", "≥2 miles")

MAX_TRIP_SECONDS = 5400
MIN_EXPECTED_SECONDS = 120
MIN_MPH, MAX_MPH = 4, 35
MAX_AGE = 95


def interval_labels(breaks) -> tuple[str, ...]:
    """'[a,b)' labels for consecutive break pairs."""
    def fmt(v):
        return f"{v:g}"
    return tuple(f"[{fmt(a)},{fmt(b)})" for a, b in zip(breaks, breaks[1:]))


def bucketize(c: Column, breaks, labels) -> Column:
    """Label of the left-closed bin holding ``c``; NULL outside all bins."""
    out = None
    for lo, hi, label in zip(breaks, breaks[1:], labels):
        cond = (c >= lo) & (c < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def rush_hour_rides(trips: DataFrame, routes: DataFrame, holidays=HOLIDAYS) -> DataFrame:
    """Non-holiday weekday rush-hour trips on routes with a cycling estimate."""
    est = bounded_broadcast(
        routes.filter(F.col("duration_in_seconds") > MIN_EXPECTED_SECONDS).select(
            "start_station_id", "end_station_id", "duration_in_seconds", "distance_in_meters"
        )
    )
    t = F.col("start_time")
    gender = (
        F.when(F.col("gender") == 1, "male").when(F.col("gender") == 2, "female").otherwise("unknown")
    )
    return (
        trips.filter(
            (F.col("trip_duration") < MAX_TRIP_SECONDS)
            & is_rush_hour(t)
            & ~is_holiday(F.to_date(t), holidays)
        )
        .join(est, ["start_station_id", "end_station_id"])
        .select(
            F.col("id").alias("trip_id"),
            gender.alias("gender"),
            (F.year(t) - F.col("birth_year")).alias("age"),
            "user_type",
            "trip_duration",
            F.col("duration_in_seconds").alias("expected_duration"),
            "distance_in_meters",
        )
    )


def ride_speeds(rides: DataFrame) -> DataFrame:
    """Time over estimate, distance in miles, speeds and report buckets."""
    miles = F.col("distance_in_meters") / METRES_PER_MILE
    return rides.withColumns(
        {
            "difference": F.col("trip_duration") - F.col("expected_duration"),
            "distance_in_miles": miles,
            "trip_mph": F.try_divide(miles, F.col("trip_duration") / 3600),
            "expected_mph": F.try_divide(miles, F.col("expected_duration") / 3600),
        }
    ).withColumns(
        {
            "expected_bucket": bucketize(F.col("expected_duration"), EXPECTED_BREAKS, EXPECTED_LABELS),
            "age_bucket": bucketize(F.col("age"), AGE_BREAKS, interval_labels(AGE_BREAKS)),
            "distance_bucket": bucketize(F.col("distance_in_miles"), DISTANCE_BREAKS, DISTANCE_LABELS),
        }
    )


def plausible_speeds(speeds: DataFrame) -> DataFrame:
    return speeds.filter((F.col("trip_mph") > MIN_MPH) & (F.col("trip_mph") < MAX_MPH))


def known_subscribers(speeds: DataFrame) -> DataFrame:
    """Plausible-speed subscriber rides with known gender and an age up to 95."""
    return plausible_speeds(speeds).filter(
        (F.col("user_type") == "Subscriber")
        & (F.col("gender") != "unknown")
        & F.col("age").isNotNull()
        & (F.col("age") <= MAX_AGE)
    )


def speed_by_user_type(speeds: DataFrame) -> DataFrame:
    return (
        plausible_speeds(speeds)
        .groupBy("distance_bucket", "user_type")
        .agg(
            F.avg("difference").alias("mean_diff"), F.stddev_samp("difference").alias("sd_diff"),
            F.avg("trip_mph").alias("mean_mph"), F.stddev_samp("trip_mph").alias("sd_mph"),
            F.count(F.lit(1)).alias("count"),
        )
    )


def speed_by_cohort(known: DataFrame, min_count: int = 1000) -> DataFrame:
    """Per (distance bucket, gender, age bucket) with more than ``min_count`` rides.

    Medians are exact and computed with the bracketed method, so a cohort
    holding most rides never sits whole in one task.
    """
    keys = ["distance_bucket", "gender", "age_bucket"]
    stats = (
        known.groupBy(*keys)
        .agg(
            F.avg("difference").alias("mean_diff"), F.stddev_samp("difference").alias("sd_diff"),
            F.avg("trip_mph").alias("mean_mph"), F.stddev_samp("trip_mph").alias("sd_mph"),
            F.count(F.lit(1)).alias("count"),
            F.avg("expected_duration").alias("mean_expected"), F.avg("age").alias("mean_age"),
        )
        .filter(F.col("count") > min_count)
    )
    big = join_null_safe(known, bounded_broadcast(stats.select(*keys)), keys, "left_semi")
    # Both medians in one pass: the two measures stacked under a measure key.
    stacked = big.select(*keys, F.lit("diff").alias("measure"), F.col("difference").alias("value")).unionByName(
        big.select(*keys, F.lit("mph").alias("measure"), F.col("trip_mph").alias("value"))
    )
    med = grouped_exact_quantile(stacked, [*keys, "measure"], "value", 0.5)
    medians = med.groupBy(*keys).agg(
        F.max(F.when(F.col("measure") == "diff", F.col("value"))).alias("median_diff"),
        F.max(F.when(F.col("measure") == "mph", F.col("value"))).alias("median_mph"),
    )
    return (
        join_null_safe(stats, medians, keys, "left")
        .select(
            *keys, "mean_diff", "median_diff", "sd_diff", "mean_mph", "median_mph", "sd_mph",
            "count", "mean_expected", "mean_age",
        )
    )


def delay_by_age(known: DataFrame, min_count: int = 1000) -> DataFrame:
    return (
        known.filter((F.col("distance_in_miles") >= 1) & (F.col("distance_in_miles") < 1.5))
        .groupBy("age", "gender")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("difference").alias("mean_diff"))
        .filter(F.col("count") > min_count)
    )


def tenth_of_mile(c: Column) -> Column:
    """Miles rounded to one decimal, halves to even."""
    return F.bround(c, 1)


def speed_by_distance(known: DataFrame, min_count: int = 1000) -> DataFrame:
    return (
        known.filter(F.col("age").between(25, 35))
        .groupBy(tenth_of_mile(F.col("distance_in_miles")).alias("granular_distance_bucket"), "gender")
        .agg(
            F.count(F.lit(1)).alias("count"), F.avg("distance_in_miles").alias("mean_distance"),
            F.avg("difference").alias("mean_diff"), F.avg("trip_mph").alias("mean_mph"),
        )
        .filter(F.col("count") > min_count)
    )
