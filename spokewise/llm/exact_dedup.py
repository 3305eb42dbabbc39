"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from spokewise.llm.common import ADDRESS, add_from_text, stored, with_row_address
from spokewise.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\f\r"
# Four primes just below 2**31 and a base for each: together 124 bits.
PRIMES = np.array([2147483647, 2147483629, 2147483587, 2147483579])
BASES = np.array([1103515245, 1220703125, 1664525001, 1812433253])
# Bytes hashed by one dot product. 255 * 2**31 * 4096 < 2**53, so doubles hold every sum exactly.
CHUNK = 4096
# Bytes compared at a time when fingerprints agree.
COMPARED = 1 << 16


def _powers() -> np.ndarray:
    out = np.ones((CHUNK, len(PRIMES)), dtype=np.int64)
    for i in range(CHUNK - 2, -1, -1):
        out[i] = out[i + 1] * BASES % PRIMES
    return out.astype(np.float64)


POWERS = _powers()


def combine(left: tuple[int, ...], right: tuple[int, ...], right_bytes: int) -> tuple[int, ...]:
    """Fingerprint of two byte strings in a row, from theirs: shift the left one by the right one's length."""
    return tuple(
        (a * pow(int(r), right_bytes, int(p)) + b) % int(p) for a, b, r, p in zip(left, right, BASES, PRIMES)
    )


def fingerprint(data: bytes) -> tuple[int, ...]:
    """Value of ``data`` as a polynomial in each base, modulo each prime.

    All chunks are hashed at once by one matrix product, then combined.
    Leading zeros don't change the value, so the first chunk is padded in front.
    """
    values = np.frombuffer(data, dtype=np.uint8)
    out = (0,) * len(PRIMES)
    for start in range(0, max(len(values), 1), CHUNK << 10):
        part = values[start : start + (CHUNK << 10)]
        padded = np.zeros(-(-max(len(part), 1) // CHUNK) * CHUNK)
        padded[len(padded) - len(part) :] = part
        chunks = (padded.reshape(-1, CHUNK) @ POWERS).astype(np.int64) % PRIMES
        value = tuple(int(x) for x in chunks[0])
        for chunk in chunks[1:]:
            value = combine(value, tuple(int(x) for x in chunk), CHUNK)
        out = combine(out, value, len(part))
    return out


def _compute(texts: list) -> list[pa.Array]:
    bare = [(t or b"").translate(None, WHITE_SPACE) for t in texts]
    prints = [b"".join(x.to_bytes(4, "big") for x in fingerprint(b)) for b in bare]
    return [
        pa.array(prints, pa.binary()),
        pa.array([len(b) for b in bare], pa.int64()),
        pa.array([hashlib.sha256(b).hexdigest() for b in bare], pa.string()),
    ]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (fingerprint, n_bytes, chunk number, chunk) of each text, a few MB at a time."""

    def batch(rows):
        columns = list(zip(*rows))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["fingerprint", "n_bytes", "chunk", "bytes"]
        )

    rows, held = [], 0
    for b in batches:
        texts = b.column("text").cast(pa.binary())
        for i in range(b.num_rows):
            bare = (texts[i].as_py() or b"").translate(None, WHITE_SPACE)
            key = b.column("fingerprint")[i].as_py(), b.column("n_bytes")[i].as_py()
            for n, start in enumerate(range(0, len(bare), COMPARED)):
                rows.append((*key, n, bare[start : start + COMPARED]))
                held += len(rows[-1][3])
                if held > 1 << 23:
                    yield batch(rows)
                    rows, held = [], 0
    if rows:
        yield batch(rows)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and the row's address (``_from_file``, ``_from_row``). The row with
    the most code points in its original text stays, then the one with the
    smallest id, then the first one read. Null texts count as empty, and all
    empty texts are one group. A null id loses every tie. An empty table gives
    an empty result. Other columns of ``docs`` are ignored.

    Texts with equal fingerprint and length are compared in chunks: each task
    keeps the smallest and largest value of every chunk, so a group of any size
    shrinks before it is shuffled. If a chunk differs, the fingerprints have
    collided, and that group is split by the digest of the whole text.
    """
    addressed = with_row_address(docs)
    rows = addressed.select(
        F.col(doc_id).alias("doc_id"),
        *ADDRESS,
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
        F.col(text).alias("text"),
    )
    fields = [
        StructField("fingerprint", BinaryType()),
        StructField("n_bytes", LongType()),
        StructField("text_sha256", StringType()),
    ]
    prints = stored(add_from_text(rows, "text", fields, _compute), "fingerprints")

    key = ["fingerprint", "n_bytes"]
    repeated = prints.groupBy(*key).count().filter("count > 1").select(*key)
    members = prints.join(repeated, key).select(*ADDRESS, *key)
    compared = (
        rows.select(*ADDRESS, "text")
        .join(members, ADDRESS)
        .select(*key, "text")
        .mapInArrow(_chunks, "fingerprint binary, n_bytes long, chunk long, bytes binary")
        .groupBy(*key, "chunk")
        .agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
    )
    collided = stored(compared.filter("low <> high").select(*key).distinct(), "collisions")
    classes = prints.join(collided.withColumn("collided", F.lit(True)), key, "left").withColumn(
        "part", F.when(F.col("collided"), F.col("text_sha256")).otherwise("")
    )
    key = [*key, "part"]
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("_less"), (-F.col("_from_file").cast("decimal(20,0)")).alias("_f"),
                          (-F.col("_from_row")).alias("_r"), "doc_id", *ADDRESS))
    groups = classes.groupBy(*key).agg(F.count("*").alias("group_size"), best.alias("best"))
    return classes.join(groups, key).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("best._from_file") == F.col("_from_file")) & (F.col("best._from_row") == F.col("_from_row"))).alias("kept"),
        "text_sha256",
        *ADDRESS,
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    rows = with_row_address(docs)
    found = exact_duplicates(rows, doc_id, text)
    dropped = stored(found.filter(~F.col("kept")).select(*ADDRESS), "dropped")
    return rows.join(dropped, ADDRESS, "left_anti").select(*docs.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate group of every document, and the row of each group that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).drop(*ADDRESS)
