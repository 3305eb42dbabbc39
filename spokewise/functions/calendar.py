"""Calendar flags shared by the demand, weather and speed analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public holidays of the study period, 2013 to 2015, as observed dates.
HOLIDAYS = (
    "2013-07-04", "2013-09-02", "2013-11-28", "2013-11-29", "2013-12-24", "2013-12-25",
    "2014-01-01", "2014-01-20", "2014-02-17", "2014-05-26", "2014-07-04", "2014-09-01",
    "2014-11-27", "2014-11-28", "2014-12-24", "2014-12-25",
    "2015-01-01", "2015-01-19", "2015-02-16", "2015-05-25", "2015-07-03", "2015-09-07",
    "2015-11-26", "2015-11-27", "2015-12-24", "2015-12-25",
)

# Start hours of the morning and evening commutes.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

# Short day names, indexed by day of week with Sunday as 0.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# First day of the analysis window of the flow and demand reports.
ANALYSIS_SINCE = "2015-09-01"


def date_lit(text: str) -> Column:
    return F.lit(dt.date.fromisoformat(text))


def dow(date: Column) -> Column:
    """Day of week, 0 = Sunday to 6 = Saturday."""
    return F.dayofweek(date) - 1


def is_weekday(date: Column) -> Column:
    return dow(date).between(1, 5)


def is_holiday(date: Column, holidays=HOLIDAYS) -> Column:
    return date.isin([dt.date.fromisoformat(h) for h in holidays])


def day_name(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), dow(date) + 1)


def is_rush_hour(ts: Column) -> Column:
    """Monday to Friday with a wall-clock start hour in the commute hours."""
    return is_weekday(F.to_date(ts)) & F.hour(ts).isin(*RUSH_HOURS)


def since(ts: Column, first_day: str = ANALYSIS_SINCE) -> Column:
    return F.to_date(ts) >= date_lit(first_day)


def with_calendar(df: DataFrame, date_col: str = "date", holidays=HOLIDAYS) -> DataFrame:
    """Add dow, year, month, holiday, weekday and weekday_non_holiday."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "dow": dow(d),
            "year": F.year(d),
            "month": F.month(d),
            "holiday": is_holiday(d, holidays),
            "weekday": is_weekday(d),
        }
    ).withColumn("weekday_non_holiday", F.col("weekday") & ~F.col("holiday"))


def hour_start(ts: Column) -> Column:
    """Wall-clock timestamp truncated to the hour, staying in ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def wall_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 on the wall clock, in which every day has 24 hours."""
    days = F.datediff(F.to_date(ts), date_lit("1970-01-01")).cast("long")
    return days * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970 on the wall clock, in which every day has 24 hours."""
    days = F.datediff(F.to_date(ts), date_lit("1970-01-01")).cast("long")
    seconds = days * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
