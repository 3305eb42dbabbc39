"""Column expressions that turn raw trip-file text into typed values.

Every function here returns a ``Column`` built from Spark built-ins, so the
work stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that loaders treat as missing values: an empty field and the
# database dump marker for NULL.
NULL_MARKERS = ("", "\\N")

# ISO layout, 'YYYY-MM-DD HH:MM:SS' with an optional fraction of a second.
ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
# Month-first layout, 'M/D/YYYY H:MM' with optional seconds and fraction.
MDY_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2}(\.\d+)?))?$"

# From this file month on, station ids lost a trailing zero ('5329.1' for
# '5329.10'); before it, some files wrote integer ids with '.0' or '.00'.
ID_LAYOUT_CUTOVER = "2021-02-01 00:00:00"


def scrub(c: Column) -> Column:
    """Null out a field whose text is empty or exactly the NULL marker."""
    return F.when(~c.isin(*NULL_MARKERS), c)


def parse_trip_time(c: Column) -> Column:
    """Parse a trip time written in either file layout to ``timestamp_ntz``.

    Times are local wall-clock values with no zone, so the result never
    passes through the session time zone. Text in neither layout, or naming
    an impossible date, gives NULL.
    """
    # The cast takes months, days and hours of one digit.
    mdy = F.regexp_replace(c, MDY_TIME, "$3-$1-$2 $4:$5$6")
    text = F.when(c.rlike(ISO_TIME), c).when(c.rlike(MDY_TIME), mdy)
    return text.try_cast("timestamp_ntz")


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from 'YYYY-MM-DD HH:MM:SS' text."""
    return F.lit(text).cast("timestamp_ntz")


def normalize_station_id(station_id: Column, start_time: Column) -> Column:
    """Bring a trip's station id to the form used by the official list.

    From February 2021 an id of digits, a dot and one digit gets its dropped
    trailing zero back; earlier a final '.0' or '.00' is removed. The result
    is NULL when either input is NULL.
    """
    cut = ntz(ID_LAYOUT_CUTOVER)
    padded = F.when(station_id.rlike(r"^\d+\.\d$"), F.concat(station_id, F.lit("0"))).otherwise(
        station_id
    )
    # Most ids have no such ending, which is cheaper to see without the pattern.
    stripped = F.when(station_id.contains(".0"), F.regexp_replace(station_id, r"\.00?$", "")).otherwise(station_id)
    return F.when(start_time >= cut, padded).when(start_time < cut, stripped)


def lenient_int(c: Column) -> Column:
    """Integer from text such as '1985' or '1985.0'; 'NULL' is NULL.

    Fractions round half away from zero, as a numeric-to-integer cast does
    in SQL databases (Spark's own cast would truncate).
    """
    num = F.when(c != F.lit("NULL"), c).try_cast("decimal(38,10)")
    return F.round(num, 0).try_cast("int")


def pad_site_id(c: Column) -> Column:
    """Station-feed id with its dropped trailing zero restored."""
    return F.when(c.rlike(r"^\d+\.\d$"), F.concat(c, F.lit("0"))).otherwise(c)


def shortest_double_text(c: Column) -> Column:
    """Shortest decimal text that reads back as the same double.

    Spark's double-to-string cast already prints the shortest round-trip
    form; plain notation is forced for the magnitudes of coordinates.
    """
    return F.when(c.isNotNull(), c.cast("string"))
