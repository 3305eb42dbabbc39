"""Trip-file ingest: from raw file lines to the docked and dockless trip tables.

Trip files come in two layouts. Files up to January 2021 have 15 columns
(with trip duration, bike id, birth year and gender); later files have 13
(with ride id and bike type, and the station name before its id). Raw lines
arrive as tables of text fields with their ``source_file`` and
``line_number``. Loading:

1. keeps the files of the archive layout (two folders deep) and the
   top-level 2024 monthly files, skipping duplicate copies elsewhere;
2. nulls empty and ``\\N`` fields, parses numbers and both time layouts;
3. rejects a whole file when any of its lines fails to parse, and lists
   those lines in a quarantine table with file and line number;
4. splits kept lines into docked trips (both station ids present, ids
   normalised to the official form) and dockless trips (the rest).

Every step is a narrow projection over the lines except the per-file
check, which is a map-side-combined aggregate of one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.text import lenient_int, normalize_station_id, parse_trip_time, scrub
from spokewise.sources.tables import bounded_broadcast, stored_once

# Field order of the two trip-file layouts, after source_file and line_number.
LEGACY_FIELDS = (
    "trip_duration", "start_time", "stop_time",
    "start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude",
    "end_station_id", "end_station_name", "end_station_latitude", "end_station_longitude",
    "bike_id", "user_type", "birth_year", "gender",
)
MODERN_FIELDS = (
    "ride_id", "rideable_type", "start_time", "stop_time",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude",
    "user_type",
)
ALL_FIELDS = tuple(dict.fromkeys(LEGACY_FIELDS + MODERN_FIELDS))

COORD = "decimal(18,15)"

# Files one level below a yearly archive folder, e.g. 2014-trips/201409-trips/x.csv.
ARCHIVE_FILE = r"^[^/]+/[^/]+/[^/]+$"
# Monthly files published at the top level from 2024 on.
TOP_LEVEL_2024 = r"^2024[^/]*$"

# Columns of the docked and dockless trip tables, in table order.
DOCKED_COLUMNS = (
    "id", "trip_duration", "start_time", "stop_time", "start_station_id", "end_station_id",
    "bike_id", "user_type", "birth_year", "gender", "ride_id", "rideable_type",
    "start_latitude", "start_longitude", "end_latitude", "end_longitude",
    "start_station_name", "end_station_name",
)
DOCKLESS_COLUMNS = (
    "id", "trip_duration", "start_time", "stop_time",
    "start_latitude", "start_longitude", "end_latitude", "end_longitude",
    "bike_id", "user_type", "birth_year", "gender", "ride_id", "rideable_type",
)

# Types of the trip columns that aren't text.
TYPES = {
    "id": "bigint", "trip_duration": "double", "start_time": "timestamp_ntz", "stop_time": "timestamp_ntz", "bike_id": "int",
    "birth_year": "int", "gender": "int", "line_number": "bigint",
    **dict.fromkeys(("start_latitude", "start_longitude", "end_latitude", "end_longitude"), COORD),
}

# Fields in which the text NULL stands for a missing value.
NULL_TEXT_FIELDS = ("birth_year", "gender")
# Bits of a trip id below the file ordinal: the line number within its file.
LINE_BITS = 32


def stored_schema(columns) -> str:
    """Schema of a stored trip table, so that one without rows reads back, too."""
    return ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in columns)


def file_month(path: Column) -> Column:
    """First 'YYYY[-]MM' in a path, as 'YYYY-MM'; it decides the file layout."""
    pattern = r"(\d{4})-?(\d{2})"
    return F.concat_ws("-", F.regexp_extract(path, pattern, 1), F.regexp_extract(path, pattern, 2))


def is_trip_file(path: Column) -> Column:
    return path.rlike(ARCHIVE_FILE) | path.rlike(TOP_LEVEL_2024)


def select_trip_files(lines: DataFrame) -> DataFrame:
    """Keep lines of files in the loaded folder layout; a pushed-down filter."""
    return lines.filter(is_trip_file(F.col("source_file")))


def typed_fields(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Scrub and type the fields of one layout; missing fields become NULL."""
    raw = {f: scrub(F.col(f)) if f in fields else F.lit(None).cast("string") for f in ALL_FIELDS}
    typed = {
        "trip_duration": raw["trip_duration"].try_cast("double"),
        "start_time": parse_trip_time(raw["start_time"]),
        "stop_time": parse_trip_time(raw["stop_time"]),
        "start_station_latitude": raw["start_station_latitude"].try_cast(COORD),
        "start_station_longitude": raw["start_station_longitude"].try_cast(COORD),
        "end_station_latitude": raw["end_station_latitude"].try_cast(COORD),
        "end_station_longitude": raw["end_station_longitude"].try_cast(COORD),
        "bike_id": raw["bike_id"].try_cast("int"),
        "birth_year": lenient_int(raw["birth_year"]),
        "gender": lenient_int(raw["gender"]),
    }
    # Names of the fields whose text did not parse, comma separated; empty when all parsed.
    # A line read from a file may also have too few or too many fields.
    malformed = [F.when(F.col("malformed"), F.lit("number of fields"))] if "malformed" in lines.columns else []
    problems = F.concat_ws(
        ",",
        *malformed,
        *[
            F.when(raw[f].isNotNull() & typed[f].isNull() & (F.lit(f not in NULL_TEXT_FIELDS) | (raw[f] != "NULL")), F.lit(f))
            for f in typed
        ],
    )
    cols = [F.col("source_file"), F.col("line_number")]
    cols += [typed.get(f, raw[f]).alias(f) for f in ALL_FIELDS]
    cols += [problems.alias("problems")]
    return lines.select(*cols)


def typed_lines(lines: DataFrame, layout: str) -> DataFrame:
    """Typed lines of one layout ('legacy' or 'modern') from the kept trip files."""
    fields = {"legacy": LEGACY_FIELDS, "modern": MODERN_FIELDS}[layout]
    return typed_fields(select_trip_files(lines), fields)


def _trip_id() -> Column:
    return F.shiftleft(F.col("file_ordinal"), LINE_BITS) + F.col("line_number")


def with_file_status(lines: DataFrame, id_base: Column | None = None) -> DataFrame:
    """Add ``file_ok`` and a unique ``id`` to typed lines.

    ``file_ok`` is false for every line of a file that holds an unparseable
    line. ``id`` is ``id_base`` plus the file's ordinal (files sorted by
    path) in the high bits and the line number in the low bits: unique, and
    the same on every recomputation, so lost tasks rebuild identical ids.
    The per-file table has one row per file and is broadcast after a size
    check.
    """
    files = (
        lines.groupBy("source_file")
        .agg(F.max(F.length("problems")).alias("worst"))
        .select(
            "source_file",
            (F.col("worst") == 0).alias("file_ok"),
            F.row_number().over(Window.orderBy("source_file")).cast("bigint").alias("file_ordinal"),
        )
    )
    ident = _trip_id()
    if id_base is not None:
        ident = ident + id_base
    return lines.join(bounded_broadcast(files), "source_file").withColumn("id", ident)


def parsed_lines(legacy_lines: DataFrame, modern_lines: DataFrame, store: bool = False) -> DataFrame:
    """Typed lines of both layouts with their file status and trip id.

    With ``store``, the typed lines are written to the scratch folder, so that
    several tables can be taken from them without parsing the text again.
    """
    lines = typed_lines(legacy_lines, "legacy").unionByName(typed_lines(modern_lines, "modern"))
    return with_file_status(stored_once(lines, "typed-lines") if store else lines)


def _zero_to_null(c: Column) -> Column:
    return F.when(c != 0, c)


def _docked() -> Column:
    return F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()


def _docked_values() -> list:
    """The docked trips' columns: ids normalised by start time, zero coordinates nulled."""
    t = F.col("start_time")
    return [
        "id", "trip_duration", "start_time", "stop_time",
        normalize_station_id(F.col("start_station_id"), t).alias("start_station_id"),
        normalize_station_id(F.col("end_station_id"), t).alias("end_station_id"),
        "bike_id", "user_type", "birth_year", "gender", "ride_id", "rideable_type",
        _zero_to_null(F.col("start_station_latitude")).alias("start_latitude"),
        _zero_to_null(F.col("start_station_longitude")).alias("start_longitude"),
        _zero_to_null(F.col("end_station_latitude")).alias("end_latitude"),
        _zero_to_null(F.col("end_station_longitude")).alias("end_longitude"),
        "start_station_name", "end_station_name",
    ]


def docked_trips(parsed: DataFrame) -> DataFrame:
    """Trips with both station ids, ids normalised by start time, zero coordinates nulled."""
    return parsed.filter(F.col("file_ok") & _docked()).select(*_docked_values())


def unchecked_trips(legacy_lines: DataFrame, modern_lines: DataFrame) -> DataFrame:
    """Every line in the docked trips' columns, before its file is checked, in a single pass over the text.

    For storing: ``of_whole_files`` takes the docked trips from what was stored.
    Files get the same ordinals as in ``with_file_status``; these need only names.
    Lines aren't filtered here, as a filter on parsed values parses them again.
    """
    names = select_trip_files(legacy_lines.select("source_file").union(modern_lines.select("source_file"))).distinct()
    files = names.withColumn("file_ordinal", F.row_number().over(Window.orderBy("source_file")).cast("bigint"))
    lines = typed_lines(legacy_lines, "legacy").unionByName(typed_lines(modern_lines, "modern"))
    numbered = lines.join(bounded_broadcast(files), "source_file").withColumn("id", _trip_id())
    return numbered.select(*_docked_values(), _docked().alias("docked"), "source_file", "problems")


def of_whole_files(stored: DataFrame) -> DataFrame:
    """The docked trips among stored ``unchecked_trips``: those of files in which every line was parsed."""
    rejected = stored.filter(F.col("problems") != "").select("source_file").distinct()
    kept = stored if rejected.isEmpty() else stored.join(bounded_broadcast(rejected), "source_file", "left_anti")
    return kept.filter("docked").select(*DOCKED_COLUMNS)


def dockless_trips(parsed: DataFrame) -> DataFrame:
    """The exact complement of the docked trips: a station id is missing.

    Station ids and names are dropped; coordinates are kept as read.
    """
    return parsed.filter(
        F.col("file_ok") & (F.col("start_station_id").isNull() | F.col("end_station_id").isNull())
    ).select(
        "id", "trip_duration", "start_time", "stop_time",
        F.col("start_station_latitude").alias("start_latitude"),
        F.col("start_station_longitude").alias("start_longitude"),
        F.col("end_station_latitude").alias("end_latitude"),
        F.col("end_station_longitude").alias("end_longitude"),
        "bike_id", "user_type", "birth_year", "gender", "ride_id", "rideable_type",
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Unparseable lines with their file, line number and failing fields."""
    return parsed.filter(F.length("problems") > 0).select(
        "source_file", "line_number", F.col("problems").alias("failed_fields")
    )


def with_month_partition(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    )


def write_trip_tables(parsed: DataFrame, dest: str, mode: str = "overwrite") -> None:
    """Write docked and dockless trips partitioned by start year and month.

    Lines are gathered by month before writing, and adaptive execution splits
    months that are large, so each task writes few files of bounded size. The
    quarantine table goes beside them.
    """
    for name, table in (("trips", docked_trips(parsed)), ("dockless_trips", dockless_trips(parsed))):
        (
            with_month_partition(table)
            .hint("rebalance", "year", "month")
            .sortWithinPartitions("year", "month", "start_time")
            .write.mode(mode)
            .partitionBy("year", "month")
            .parquet(f"{dest}/{name}")
        )
    quarantined_lines(parsed).write.mode(mode).parquet(f"{dest}/quarantine")
