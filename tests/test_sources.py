"""Reading raw trip CSV files back into line tables."""

import os
import tempfile

from pyspark.sql import functions as F


def _write_files(lines_df, root, layout_fields):
    # Writes each source file of a line table as a CSV with a header, in line order.
    for row in lines_df.select("source_file").distinct().collect():
        rows = lines_df.filter(F.col("source_file") == row.source_file).orderBy("line_number").collect()
        path = os.path.join(root, row.source_file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(",".join(layout_fields) + "\n")
            for r in rows:
                fh.write(",".join('"' + (r[f] or "") + '"' if r[f] is not None and "," in r[f] else (r[f] or "") for f in layout_fields) + "\n")


def test_unparseable_line_rejects_its_whole_file(spark):
    from spokewise.sources import trips as trip_src
    from spokewise.sources.trips import LEGACY_FIELDS, MODERN_FIELDS

    good = ["300", "2015-01-01 08:00:00", "2015-01-01 08:05:00", "72", "A", "40.7", "-74.0", "79", "B", "40.71", "-74.01", "15001", "Subscriber", "1985", "1"]
    # Made-up corrupted line for the test: the start time is not a time.
    bad = list(good)
    bad[1] = "yesterday"
    cols = "source_file string, line_number bigint, " + ", ".join(f"{f} string" for f in LEGACY_FIELDS)
    legacy = spark.createDataFrame(
        [("2015-trips/201501-trips/a.csv", 2, *good), ("2015-trips/201501-trips/a.csv", 3, *bad),
         ("2015-trips/201501-trips/b.csv", 2, *good), ("2015-trips/201501-trips/b.csv", 3, *good)],
        cols,
    )
    modern = spark.createDataFrame([], "source_file string, line_number bigint, " + ", ".join(f"{f} string" for f in MODERN_FIELDS))
    parsed = trip_src.parsed_lines(legacy, modern)
    docked = trip_src.docked_trips(parsed).collect()
    assert len(docked) == 2 and len({r.id for r in docked}) == 2
    q = trip_src.quarantined_lines(parsed).collect()
    assert [(r.source_file, r.line_number, r.failed_fields) for r in q] == [("2015-trips/201501-trips/a.csv", 3, "start_time")]
    stored = trip_src.of_whole_files(trip_src.unchecked_trips(legacy, modern))
    assert stored.columns == list(trip_src.DOCKED_COLUMNS) and sorted(stored.collect()) == sorted(docked)
