"""Steps that several text operators share: stored intermediates, row addresses, batch-wise text work."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spokewise.sources.tables import scratch_dir

ADDRESS = ["_from_file", "_from_row"]


class Remembered(dict):
    """Results of ``compute`` by argument, forgotten when ``limit`` of them are held.

    Texts repeat most of their words, so work done once per word and worker is
    far less than work done per occurrence.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


def letter_runs(token: str) -> list[str]:
    """Lower-case runs of letters in ``token``."""
    return [token.lower()] if token.isalpha() else "".join(c if c.isalpha() else " " for c in token).lower().split()


def count_terms(df: DataFrame, text: str, by: str, terms: Callable[[list[bytes]], Iterable]) -> DataFrame:
    """(``by``, term, n): how often ``terms`` names each term in the texts, per value of ``by``.

    ``terms`` gets a text's tokens and returns terms, or a mapping of terms to counts.
    Every task adds up its own counts before anything is shuffled.
    """
    kind = pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit():
            rows = [(k, t, n) for k, found in counts.items() for t, n in found.items()]
            columns = list(zip(*rows)) or [(), (), ()]
            for at in range(0, len(rows), 50_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[at : at + 50_000], k) for c, k in zip(columns, (kind, kind, pa.int64()))],
                    names=["by", "term", "n"],
                )

        counts: dict[str, Counter] = {}
        for batch in batches:
            for key, value in zip(batch.column("by").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                counts.setdefault(key, Counter()).update(terms((value or b"").split()))
            if sum(map(len, counts.values())) > 1_000_000:
                yield from emit()
                counts = {}
        yield from emit()

    rows = df.select(F.col(by).cast("string").alias("by"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "by string, term string, n long").groupBy("by", "term").agg(F.sum("n").alias("n"))


def bit_filter(places: DataFrame, bits: int) -> Broadcast:
    """A filter of ``2 ** bits`` bits with those set that column ``place`` names: its size doesn't depend on the data."""
    row = 32_768  # bits that Spark's bitmap functions keep together
    rows = places.groupBy(F.floor(F.col("place") / row).alias("row")).agg(F.bitmap_construct_agg(F.col("place") % row).alias("bits"))
    out = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for r in rows.toLocalIterator():
        out[r.row * row // 8 :][: row // 8] = np.frombuffer(r.bits, dtype=np.uint8)
    return places.sparkSession.sparkContext.broadcast(out)


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the filter ``bits`` has each of ``places``."""
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps start from the written files, so a lost executor costs no
    recomputation and every reader sees the same rows.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_address(df: DataFrame) -> DataFrame:
    """Add ``_from_file`` and ``_from_row``: the file a row was read from and its position there.

    The pair tells apart rows that repeat in every column, and stays the same
    however the files are dealt to tasks. A frame that isn't read from files
    is stored first. A frame that has both columns keeps them.
    """
    if set(ADDRESS) <= set(df.columns):
        return df
    try:
        return df.select(
            "*", F.xxhash64("_metadata.file_path").alias("_from_file"), F.col("_metadata.row_index").alias("_from_row")
        )
    except AnalysisException:
        return with_row_address(stored(df, "addressed"))


def add_from_text(
    df: DataFrame, text: str, fields: Sequence[StructField], compute: Callable[[list], list[pa.Array]]
) -> DataFrame:
    """Replace column ``text`` by columns computed from it, one Arrow batch at a time.

    ``compute`` gets the batch's texts as UTF-8 bytes (None for null) and
    returns one array for each of ``fields``. Columns of ``df`` with the same
    names are replaced.
    """
    keep = [c for c in df.columns if c not in (text, *(f.name for f in fields))]
    names = keep + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(text).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *compute(values)], names=names)

    return df.mapInArrow(run, StructType([*(df.schema[c] for c in keep), *fields]))
