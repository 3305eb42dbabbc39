"""Fleet size and bike transfers between stations.

Rolling distinct counts (stations or bikes seen in the last 28 days) avoid a
date-range join: each distinct (key, day) emits +1 on its day and -1 when
its 28-day window ends or the key is seen again, whichever comes first, so a
running sum over the calendar gives the distinct count. Only that running
sum runs without a partition key, over one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.calendar import date_lit, month_start, wall_micros, wall_seconds
from spokewise.sources.tables import bounded_broadcast, stored_once

DAY_MICROS = 86_400_000_000


def daily_station_presence(trips: DataFrame) -> DataFrame:
    """Distinct (start date, station) over both ends of every trip."""
    return trips.select(
        F.to_date("start_time").alias("date"),
        F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"),
    ).distinct()


def daily_bike_presence(trips: DataFrame) -> DataFrame:
    return trips.select(F.to_date("start_time").alias("date"), "bike_id").distinct()


def rolling_distinct(presence: DataFrame, key: str, start: str, end: str, days: int = 28, out: str = "n") -> DataFrame:
    """For each date in [start, end], distinct non-null keys seen in the last ``days`` days.

    Dates whose window holds no presence row at all give no row; a window
    holding only NULL keys gives 0.
    """
    # No other day counts in any window.
    near = F.col("date").between(F.date_sub(date_lit(start), days - 1), date_lit(end))
    # Read several times below, and much smaller than the trips it comes from.
    p = stored_once(presence.select("date", key).filter(near).distinct(), "presence")
    nxt = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    keyed = (
        p.filter(F.col(key).isNotNull())
        .withColumn("until", F.least(F.date_add("date", days), F.coalesce(nxt, F.date_add("date", days))))
    )
    any_day = p.select("date").distinct().withColumn(
        "until",
        F.least(
            F.date_add("date", days),
            F.coalesce(F.lead("date").over(Window.orderBy("date")), F.date_add("date", days)),
        ),
    )

    def deltas(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(F.col("date"), F.lit(1).alias("d"))
            .unionByName(df.select(F.col("until").alias("date"), F.lit(-1).alias("d")))
            .groupBy("date")
            .agg(F.sum("d").alias(name))
        )

    lo = date_lit(start)
    span = p.agg(F.least(F.min("date"), lo).alias("first")).select(
        F.explode(F.sequence(F.col("first"), date_lit(end))).alias("date")
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    series = (
        span.join(deltas(keyed, "dk"), "date", "left")
        .join(deltas(any_day, "da"), "date", "left")
        .select(
            "date",
            F.sum(F.coalesce("dk", F.lit(0))).over(running).alias(out),
            F.sum(F.coalesce("da", F.lit(0))).over(running).alias("days_seen"),
        )
    )
    return series.filter((F.col("date") >= lo) & (F.col("days_seen") > 0)).select(
        "date", F.col(out).cast("bigint").alias(out)
    )


# Order of a bike's trips with equal start time, where a result may not depend on trip ids.
BY_STOP = ("stop_time", "end_station_id", "start_station_id")


def bike_next_trip(trips: DataFrame, chunks: int | None = None, ties=("id",)) -> DataFrame:
    """Each drop-off with the station and time of the same bike's next pick-up.

    Trips are ordered per bike by start time, then by the columns ``ties``,
    nulls last. Trips without a bike id are left out, as are trips with no
    following pick-up station.

    Rows are cut into about ``chunks`` chunks of similar size at quantiles
    of a (bike, start second) key, so a bike holding a large share of all
    trips spans many chunks and many tasks. ``lead`` runs within each chunk;
    a chunk's last row takes the first row of the next chunk when it is the
    same bike, from a table of one row per chunk. Quantiles are keys of trips,
    so the first row of a chunk is among the few whose key is its lower bound.
    """
    from pyspark.ml.feature import Bucketizer

    spark = trips.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A double holds any bike id, and no two bikes overlap in years of four digits. Rounding may join seconds of one bike, but never changes their order.
    key = F.col("bike_id").cast("double") * (1 << 39) + wall_seconds(F.col("start_time"))
    keyed = (
        trips.filter(F.col("bike_id").isNotNull())
        .select("id", "bike_id", "start_time", "stop_time", "start_station_id", "end_station_id")
        .withColumn("k", key)
    )
    cuts = keyed.stat.approxQuantile("k", [i / n for i in range(1, n)], 1.0 / (10 * n))
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    chunked = Bucketizer(splits=splits, inputCol="k", outputCol="chunk", handleInvalid="keep").transform(keyed)
    columns = ("bike_id", "start_time", *ties)
    # The key comes first, as it alone tells most trips apart and sorts as a plain number.
    w = Window.partitionBy("chunk").orderBy(*(F.asc_nulls_last(name) for name in ("k", *columns)))
    nxt = F.lead(F.struct("bike_id", "start_station_id", "start_time")).over(w)
    within = chunked.withColumn("nxt", nxt)
    order = F.struct(*(c for name in columns for c in (F.col(name).isNull(), F.col(name))))
    firsts = chunked.filter(F.col("k").isin(cuts) | F.col("k").isNull()).groupBy("chunk").agg(
        F.min_by(F.struct("bike_id", "start_station_id", "start_time"), order).alias("following")
    )
    following = firsts.withColumn("chunk", F.col("chunk") - 1)
    after = F.coalesce(F.col("nxt"), F.col("following"))
    same = after["bike_id"] == F.col("bike_id")
    return (
        within.join(F.broadcast(following), "chunk", "left")
        .select(
            "id", "bike_id", "start_time", "stop_time", "end_station_id",
            F.when(same, after["start_station_id"]).alias("next_start_station_id"),
            F.when(same, after["start_time"]).alias("next_start_time"),
        )
        .filter(F.col("next_start_station_id").isNotNull())
    )


def long_gaps(drop_offs: DataFrame, days: float = 7) -> DataFrame:
    """Drop-offs whose bike was next picked up more than ``days`` days later, with the gap in days."""
    gap = (wall_micros(F.col("next_start_time")) - wall_micros(F.col("stop_time"))) / DAY_MICROS
    return drop_offs.withColumn("gap_days", gap).filter(F.col("gap_days") > days)


def station_bike_stock(drop_offs: DataFrame) -> DataFrame:
    """Average number of bikes standing at each station on each day.

    A bike stands from its drop-off to its next pick-up if both are at the same
    station. A stand gives the hours of its first and last day, and two marks:
    one where its full days begin and one where they end. The running sum of
    the marks is the number of bikes that stood all day, so a stand of years
    adds no more rows than one of two days.
    """
    came, went = wall_micros(F.col("stop_time")), wall_micros(F.col("next_start_time"))
    stands = drop_offs.filter(F.col("end_station_id") == F.col("next_start_station_id")).select(
        F.col("end_station_id").alias("station_id"), came.alias("came"), went.alias("went")
    ).filter(F.col("went") > F.col("came"))
    first, last = F.floor(F.col("came") / DAY_MICROS), F.floor(F.col("went") / DAY_MICROS)

    def entry(day, part, full) -> F.Column:
        return F.struct(day.cast("int").alias("day"), part.cast("long").alias("part"), F.lit(full).alias("full"))

    none = F.lit(0)
    within = F.array(entry(first, F.col("went") - F.col("came"), 0))
    across = F.array(
        entry(first, (first + 1) * DAY_MICROS - F.col("came"), 0), entry(first + 1, none, 1),
        entry(last, F.col("went") - last * DAY_MICROS, -1),
    )
    marks = stands.select("station_id", F.inline(F.when(first == last, within).otherwise(across)))
    daily = marks.groupBy("station_id", "day").agg(F.sum("part").alias("part"), F.sum("full").alias("full"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    level = daily.withColumns({"full": F.sum("full").over(by_day), "next": F.coalesce(F.lead("day").over(by_day), F.col("day") + 1)})
    # Between two marks the number of bikes that stand all day doesn't change.
    until = F.when(F.col("full") > 0, F.col("next") - 1).otherwise(F.col("day"))
    days = level.withColumn("at", F.explode(F.sequence("day", until)))
    part = F.when(F.col("at") == F.col("day"), F.col("part")).otherwise(0)
    return days.select(
        "station_id", F.date_add(date_lit("1970-01-01"), F.col("at")).alias("date"), (part / DAY_MICROS + F.col("full")).alias("avg_bikes")
    ).filter(F.col("avg_bikes") > 0)


def _transfer_counts(drop_offs: DataFrame, *keys) -> DataFrame:
    moved = (F.col("end_station_id") != F.col("next_start_station_id")).cast("bigint")
    return drop_offs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_drop_offs"),
        F.sum(moved).alias("transported_to_other_station"),
    )


def station_transfers(drop_offs: DataFrame) -> DataFrame:
    return _transfer_counts(drop_offs, "end_station_id")


def station_month_transfers(drop_offs: DataFrame, *by: str) -> DataFrame:
    return _transfer_counts(drop_offs, *by, month_start(F.col("stop_time")).alias("month"), "end_station_id")


def station_hour_transfers(drop_offs: DataFrame) -> DataFrame:
    return _transfer_counts(drop_offs, F.hour("stop_time").alias("hour"), "end_station_id")


def _frac() -> F.Column:
    return F.try_divide(
        F.sum("transported_to_other_station").cast("double"), F.sum("total_drop_offs").cast("double")
    )


def transfer_rate(counts: DataFrame) -> DataFrame:
    """System-wide share of drop-offs followed by a move: a ratio of sums."""
    return counts.agg(_frac().alias("frac"))


def _with_station(counts: DataFrame, stations: DataFrame) -> DataFrame:
    st = bounded_broadcast(stations.select(F.col("normalized_id").alias("end_station_id"), "ntaname"))
    return counts.join(st, "end_station_id")


def neighbourhood_transfer_rate(counts: DataFrame, stations: DataFrame) -> DataFrame:
    return (
        _with_station(counts, stations)
        .groupBy("ntaname")
        .agg(_frac().alias("frac"), F.sum("total_drop_offs").alias("total"))
        .orderBy(F.desc_nulls_last("frac"))
    )


def neighbourhood_hour_transfer_rate(
    hour_counts: DataFrame, stations: DataFrame, min_total: int = 1000, names=None
) -> DataFrame:
    df = _with_station(hour_counts, stations)
    if names is not None:
        df = df.filter(F.col("ntaname").isin(list(names)))
    return (
        df.groupBy("ntaname", "hour")
        .agg(_frac().alias("frac"), F.sum("total_drop_offs").alias("total"))
        .filter(F.col("total") > min_total)
        .orderBy(F.asc_nulls_first("ntaname"), "hour")
    )


def monthly_transfer_rate(month_counts: DataFrame) -> DataFrame:
    return (
        month_counts.groupBy("month")
        .agg(_frac().alias("frac"), F.sum("total_drop_offs").alias("total"))
        .orderBy("month")
    )
