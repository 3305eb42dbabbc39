"""Restartable incremental trip ingest with Structured Streaming.

Raw trip-file lines land as Parquet files in two folders, one per layout. A
file-source stream per folder picks up new landing files;
``trigger(availableNow=True)`` processes what has arrived and stops, so a
scheduler can run it once a month.

Each line of a trip file is loaded once, however it lands:

* the stream checkpoint records which landing files each batch read, so a
  restart resumes after the last committed batch;
* every batch writes its rows under a path keyed by layout and batch id, in
  overwrite mode, so a batch replayed after a crash replaces its own output;
* a manifest, written last, lists the runs of line numbers loaded from each
  trip file. Lines in such a run are skipped when they land again; the rest of
  a trip file that is split over landing files still loads. Rejected files
  aren't listed, so they load once repaired.

A trip file keeps the ordinal it first got, which makes up its trips' ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spokewise.sources import trips as trip_src
from spokewise.sources.tables import bounded_broadcast, path_exists, scratch_dir

LAYOUTS = {"legacy": trip_src.LEGACY_FIELDS, "modern": trip_src.MODERN_FIELDS}
LAYOUT_CODE = {"legacy": 0, "modern": 1}
# Id bits: layout (1) | trip file (30) | line (32).
FILE_BITS = 30
MANIFEST = "source_file string, file_ordinal long, first_line long, last_line long, layout string, batch long"


def line_schema(fields) -> StructType:
    return StructType(
        [StructField("source_file", StringType()), StructField("line_number", LongType())]
        + [StructField(f, StringType()) for f in fields]
    )


def _manifest(spark: SparkSession, root: str, layout: str, batch_id: int) -> DataFrame:
    """Runs of lines that other batches of this layout have loaded; empty before the first batch is done."""
    own = f"{root}/layout={layout}"  # the other layout may be loading at the same time
    if not path_exists(spark, own):
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).option("basePath", root).parquet(own).filter(F.col("batch") != batch_id)


def _line_runs(lines: DataFrame) -> DataFrame:
    """Runs of consecutive line numbers per trip file, and whether a run holds a line more than once."""
    # Within a run, line number less rank is constant. Blocks keep one large file out of a single task.
    block = F.floor(F.col("line_number") / 1_000_000)
    rank = F.dense_rank().over(Window.partitionBy("source_file", "block").orderBy("line_number"))
    first, last = F.min("line_number"), F.max("line_number")
    return (
        lines.select("source_file", "line_number", block.alias("block"))
        .withColumn("run", F.col("line_number") - rank)
        .groupBy("source_file", "block", "run")
        .agg(first.alias("first_line"), last.alias("last_line"), (F.count("line_number") > last - first + 1).alias("repeats"))
        .drop("block", "run")
    )


def _load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, layout: str, dest: str) -> None:
    """Load one batch; ``spark`` is the caller's session, which plans adaptively where a stream's own may not."""
    typed, path = trip_src.typed_lines(batch, layout), scratch_dir(spark, "typed-lines")
    typed.write.parquet(path)
    lines = spark.read.schema(typed.schema).parquet(path)
    loaded = _manifest(spark, f"{dest}/_manifest", layout, batch_id).cache()
    after = loaded.agg(F.max("file_ordinal")).first()[0]
    if after is not None:
        again = (F.col("l.source_file") == F.col("m.source_file")) & F.col("l.line_number").between(
            F.col("m.first_line"), F.col("m.last_line")
        )
        lines = lines.alias("l").join(bounded_broadcast(loaded).alias("m"), again, "left_anti")
    runs = _line_runs(lines).cache()
    repeated = runs.filter("repeats").select("source_file").distinct()
    if not repeated.isEmpty():
        # Whole lines are shuffled only for files that hold a line more than once.
        once = lines.join(repeated, "source_file", "left_semi").dropDuplicates(["source_file", "line_number"])
        lines = lines.join(repeated, "source_file", "left_anti").unionByName(once)
    known = loaded.groupBy("source_file").agg(F.min("file_ordinal").alias("known"))
    files = (
        lines.groupBy("source_file")
        .agg((F.max(F.length("problems")) == 0).alias("file_ok"))
        .join(known, "source_file", "left")
        .withColumn("new", F.row_number().over(Window.orderBy(F.col("known").isNotNull(), "source_file")) + (after or 0))
        .select("source_file", "file_ok", F.coalesce("known", "new").cast("long").alias("file_ordinal"))
    )
    files = bounded_broadcast(files)
    layout_bit = F.lit(LAYOUT_CODE[layout] << (FILE_BITS + trip_src.LINE_BITS))
    ident = F.shiftleft("file_ordinal", trip_src.LINE_BITS) + F.col("line_number") + layout_bit
    parsed = lines.join(files, "source_file").withColumn("id", ident)
    try:
        part = f"layout={layout}/batch={batch_id}"
        for name, table in (
            ("trips", trip_src.docked_trips(parsed)),
            ("dockless_trips", trip_src.dockless_trips(parsed)),
        ):
            # Gathered by month, so that a batch adds few files however many tasks read it.
            (
                trip_src.with_month_partition(table)
                .hint("rebalance", "year", "month")
                .write.mode("overwrite")
                .partitionBy("year", "month")
                .parquet(f"{dest}/{name}/{part}")
            )
        trip_src.quarantined_lines(parsed).write.mode("overwrite").parquet(f"{dest}/quarantine/{part}")
        entries = runs.join(files.filter("file_ok"), "source_file").select("source_file", "file_ordinal", "first_line", "last_line")
        entries.coalesce(1).write.mode("overwrite").parquet(f"{dest}/_manifest/{part}")
    finally:
        runs.unpersist()
        loaded.unpersist()


def ingest_new_files(
    spark: SparkSession,
    landing: dict[str, str],
    dest: str,
    checkpoint: str,
    max_files_per_trigger: int = 64,
) -> None:
    """Load every trip file that has landed since the last run, once.

    ``landing`` maps a layout name ('legacy', 'modern') to its landing
    folder. Runs the layouts' streams side by side until the files present have
    been processed, then returns.
    """
    queries = []
    for layout, folder in landing.items():
        stream = (
            spark.readStream.schema(line_schema(LAYOUTS[layout]))
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder)
        )
        queries.append(
            stream.writeStream.foreachBatch(
                lambda df, bid, layout=layout: _load_batch(spark, df, bid, layout, dest)
            )
            .option("checkpointLocation", os.path.join(checkpoint, layout))
            .trigger(availableNow=True)
            .start()
        )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()  # the others, if one has failed


def read_loaded(spark: SparkSession, dest: str, table: str = "trips") -> DataFrame:
    """The docked (``trips``) or dockless table written by the incremental load."""
    cols = trip_src.DOCKED_COLUMNS if table == "trips" else trip_src.DOCKLESS_COLUMNS
    return spark.read.schema(trip_src.stored_schema(cols)).option("basePath", f"{dest}/{table}").parquet(f"{dest}/{table}").select(*cols)
