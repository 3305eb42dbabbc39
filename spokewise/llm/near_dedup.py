"""Near duplicates by SimHash fingerprints, found with pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from spokewise.llm.common import ADDRESS, add_from_text, stored, with_row_address
from spokewise.llm.components import connected_components
from spokewise.sources.tables import read_table

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
# Shingles whose bits are counted at a time; bounds memory for very long texts.
COUNTED = 1 << 16
# Reference fingerprints whose distances are tabulated. Any values do; these are spread at random.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Fingerprints compared within one group; larger groups are split into chunks and every pair of chunks compared.
GROUP = 2048


def simhash(data: bytes, words: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, each counted as often as it occurs.

    ASCII letters are lower-cased and words split at ASCII white space. A text
    with fewer words is one shingle; one without words gives 0.
    """
    found = data.translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(found) - words + 1, 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_digest
    for at in range(0, n, COUNTED):
        part = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + COUNTED], ends[at : at + COUNTED])])
        bits = np.unpackbits(np.frombuffer(part, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def linked_in_groups(prints: np.ndarray, sizes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, all fingerprints at most ``distance`` bits apart.

    ``prints`` holds the groups one after another. Each fingerprint's distances
    to the pivots are tabulated first. Two fingerprints can't be closer than
    the largest difference between their table rows, so pairs beyond
    ``distance`` there are discarded, and only the rest is compared. Of the
    pairs found, those that join two parts not yet connected are returned: a
    group of copies gives as many links as members less one, not all pairs.
    """
    n = len(prints)
    end = np.repeat(np.cumsum(sizes), sizes)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    root, at, step, links = np.arange(n), np.arange(n), 1, []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    while len(at := at[at + step < end[at]]):
        a = at
        for k in range(len(PIVOTS)):
            a = a[np.abs(table[a, k] - table[a + step, k]) <= distance]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        a = a[root[a] != root[a + step]]
        for i in a.tolist():
            x, y = top(i), top(i + step)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((i, i + step))
        if len(a):
            while (root[root] != root).any():
                root = root[root]
        step += 1
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct 64-bit fingerprints within ``distance`` bits of each other.

    The bits are cut into ``distance + 2`` blocks. Close fingerprints agree in
    two blocks at least, so each pair of blocks deals them into groups that
    share those bits, and no close pair is missed. Groups above ``GROUP``
    members are cut into chunks, with one task for each pair of chunks.
    """
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(((1 << (b - a)) - 1) << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("t", "k"),
    )
    large = keyed.groupBy("t", "k").count().filter(F.col("count") > GROUP)
    parts = large.select("t", "k", F.ceil(F.col("count") / GROUP).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j"))
    )
    dealt = (
        keyed.join(parts, ["t", "k"], "left")
        .withColumn("pair", F.explode(F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(others)))
        .groupBy("t", "k", "pair")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            flat = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            a, b = linked_in_groups(flat, np.diff(members.offsets.to_numpy()), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``distance`` bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest id in the group), ``kept`` (true for one row of
    each group: the one with that id, or the first of its repeats) and the
    row's address. Null and empty texts have fingerprint 0 and link like any
    other. Null ids never name a group unless all its ids are null. An empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    rows = with_row_address(docs).select(F.col(doc_id).alias("doc_id"), *ADDRESS, F.col(text).alias("text"))
    hashed = stored(
        add_from_text(
            rows, "text", [StructField("fingerprint", LongType())],
            lambda texts: [_signed([simhash(t or b"", words) for t in texts])],
        ),
        "simhash",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_none"), "doc_id", *ADDRESS))
    groups = stored(hashed.groupBy("fingerprint").agg(first.alias("first")), "distinct-simhash")
    linked = connected_components(close_fingerprints(groups.select("fingerprint"), distance))
    labelled = groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    best = labelled.groupBy("component").agg(F.min("first").alias("best"))
    named = labelled.select("fingerprint", "component").join(best, "component").select("fingerprint", "best")
    return hashed.join(named, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("best.doc_id").alias("component_id"),
        ((F.col("best._from_file") == F.col("_from_file")) & (F.col("best._from_row") == F.col("_from_row"))).alias("kept"),
        *ADDRESS,
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, columns unchanged."""
    rows = with_row_address(docs)
    found = near_duplicates(rows, doc_id, text, words, distance)
    dropped = stored(found.filter(~F.col("kept")).select(*ADDRESS), "dropped")
    return rows.join(dropped, ADDRESS, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop(*ADDRESS)
