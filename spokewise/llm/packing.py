"""Packing of tokenised documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from spokewise.llm.common import Remembered, stored
from spokewise.sources.tables import read_table

LENGTH = 2048
# Pieces packed by one task.
GROUP = 1 << 17
# Byte-level vocabularies write each byte as one printable character.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)
}


class WordEncoder:
    """Token ids of whole texts under a vocabulary that never joins across white space.

    Every white-space separated word is encoded once and remembered. Words of
    plain lower-case letters go straight to the vocabulary's merges; all others
    pass through the tokenizer's own normalising and splitting.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.words, self.letters, self.marks = (Remembered(f) for f in (self._word, self._letters, self._whole))

    def _letters(self, word: str) -> bytes:
        merged = self.merge(word.encode().decode("latin-1").translate(BYTE_CHARS))
        return np.array([t.id for t in merged], dtype="<u4").tobytes()

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(".,!?;:")
        if core.isalpha() and max(core) < "Ā":
            return self.letters[core.lower()] + (self.marks[text[len(core) :]] if len(core) < len(text) else b"")
        return self._whole(text)

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's own encoder, kept from task to task."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                 length: int = LENGTH) -> DataFrame:
    """Token ids of every document, closed by id 0 and cut into pieces of ``length``.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    counts = [StructField(c, LongType()) for c in ("start", "length", "ids_crc32")]
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), StructField("piece", IntegerType()), *counts])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for i, value in enumerate(batch.column("text").cast(pa.binary())):
                ids = encoder.encode(value.as_py() or b"") + b"\0\0\0\0"
                for n, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append(i)
                    pieces.append(n)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(v, pa.int64()) for v in (starts, lengths, sums))],
                names=schema.names,
            )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece and its offset there.

    Longest first, each piece goes where the squared counts of open bins per
    residual gap, summed over all gaps, become smallest; a new bin counts as a
    place too. This keeps bins of every gap at hand, but leaves some unfilled
    at the end. The pieces in those are dealt once more, each to the fullest
    bin that takes it.
    """
    order = np.argsort(-lengths, kind="stable")
    where, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    bins = 0

    def deal(items: np.ndarray, squares: bool) -> np.ndarray:
        nonlocal bins
        count = np.zeros(capacity + 1, dtype=np.int64)
        by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        for i in items.tolist():
            size = int(lengths[i])
            here = count[size:capacity]
            gap = capacity
            if squares and len(here):
                change = 2 * (count[: capacity - size] - here) + 2
                change[0] = 1 - 2 * here[0]
                change[here == 0] = np.iinfo(np.int64).max
                best = int(change.argmin())
                if here[best] and change[best] <= 2 * count[capacity - size] + 1:
                    gap = size + best
            elif len(here) and here.any():
                gap = size + int(np.argmax(here > 0))
            if gap == capacity:
                where[i], bins = bins, bins + 1
            else:
                where[i] = by_gap[gap].pop()
                count[gap] -= 1
            offset[i] = capacity - gap
            count[gap - size] += gap > size
            by_gap[gap - size].append(int(where[i]))
        return np.array([b for gap in by_gap[1:] for b in gap], dtype=np.int64)

    loose = deal(order, True)
    again = order[np.isin(where[order], loose)]
    deal(again, False)
    return where, offset


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``length`` tokens.

    Rows are dealt at random into groups of about ``GROUP``, each packed by one
    task; a group wastes a few sequences at most. Equal rows are packed one by
    one. An empty table gives an empty result.
    """
    pieces = stored(pieces.withColumn("_deal", F.floor(F.rand(7) * (1 << 40))), "pieces")
    groups = -(-pieces.count() // GROUP) or 1
    schema = StructType([*pieces.drop("_deal").schema, *(StructField(c, LongType()) for c in ("sequence_id", "offset"))])

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        where, offset = sum_of_squares(rows["length"].to_numpy(), length)
        group = int(rows["_group"].iat[0])
        return rows.assign(sequence_id=where + (group << 32), offset=offset)[schema.names]

    return pieces.withColumn("_group", F.pmod("_deal", F.lit(groups))).groupBy("_group").applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Pack documents into as few sequences of at most ``length`` tokens as can be.

    Every document ends with id 0, also a null or empty one, and only those
    longer than a sequence are cut. Columns: see ``token_pieces``, plus
    ``sequence_id`` and the piece's ``offset`` there. Null ids stay null, other
    columns are ignored.
    """
    return pack(token_pieces(docs, tokenizer_file, doc_id, text, length), length)


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 2,048 tokens from all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
