"""Incremental trip load: restarts and re-landed files add nothing."""

import os
import tempfile

from pyspark.sql import functions as F
from spokewise.sources.tables import read_table
from spokewise.streaming.ingest import LAYOUTS, ingest_new_files, read_loaded


def _land(spark, tables, root, parts):
    folders = {}
    for layout, table in (("legacy", "legacy_rides"), ("modern", "modern_rides")):
        path = os.path.join(root, "landing", layout)
        read_table(spark, tables, table).repartition(parts, "source_file").write.mode("overwrite").parquet(path)
        folders[layout] = path
    return folders


def _without_id(df):
    return df.select([c for c in df.columns if c != "id"])


def _lines(spark, rows):
    """Trip-file lines made up for the test: (file, line, start time)."""
    values = {"trip_duration": "600", "stop_time": "2016-05-01 08:10:00", "start_station_id": "72", "end_station_id": "79",
              "start_station_name": "A", "end_station_name": "B", "bike_id": "7"}
    df = spark.createDataFrame(rows, "source_file string, line_number long, start_time string")
    df = df.withColumns({k: F.lit(v) for k, v in values.items()})
    return df.select("source_file", "line_number", *(
        F.col(f) if f in df.columns else F.lit(None).cast("string").alias(f) for f in LAYOUTS["legacy"]
    ))


def _load(spark, root, *batches, files_per_batch=10):
    folder = os.path.join(root, "legacy")
    for rows in batches:
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    ingest_new_files(spark, {"legacy": folder}, f"{root}/load", f"{root}/ckpt", files_per_batch)
    loaded = read_loaded(spark, f"{root}/load")
    assert loaded.select("id").distinct().count() == loaded.count()
    return loaded.count()


A, B = (f"2016-trips/201605-trips/201605-trips_{n}.csv" for n in (1, 2))
GOOD = "2016-05-01 08:00:00"


def test_a_trip_file_split_over_batches_loads_whole(spark, tmp_path):
    root = str(tmp_path)
    assert _load(spark, root, [(A, 2, GOOD), (B, 2, GOOD)]) == 2
    assert _load(spark, root, [(A, 3, GOOD), (A, 5, GOOD)]) == 4
    assert _load(spark, root, [(A, 2, GOOD), (A, 4, GOOD)]) == 5


def test_a_trip_file_landing_twice_in_one_batch_loads_once(spark, tmp_path):
    twice = [(A, 2, GOOD), (A, 3, GOOD)]
    assert _load(spark, str(tmp_path), twice, twice, [(B, 2, GOOD)]) == 3


def test_a_rejected_file_loads_once_repaired(spark, tmp_path):
    root = str(tmp_path)
    assert _load(spark, root, [(A, 2, GOOD), (A, 3, "NULL")], [(B, 2, GOOD)]) == 1
    assert _load(spark, root, [(A, 2, GOOD), (A, 3, GOOD)]) == 3


def test_a_crash_in_the_first_manifest_write_does_not_stop_restarts(spark, tmp_path):
    os.makedirs(tmp_path / "load" / "_manifest" / "layout=legacy" / "batch=0" / "_temporary")
    assert _load(spark, str(tmp_path), [(A, 2, GOOD)], [(B, 2, GOOD)]) == 2


def test_a_batch_writes_one_file_a_month(spark, tmp_path):
    rows = [(A, n, GOOD) for n in range(2, 400)]
    assert _load(spark, str(tmp_path), rows) == len(rows)
    assert len(list((tmp_path / "load" / "trips").rglob("*.parquet"))) == 1
