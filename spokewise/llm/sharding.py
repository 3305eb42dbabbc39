"""Balanced sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.common import ADDRESS, stored, with_row_address
from spokewise.sources.tables import read_table

# The ring is divided into this many cells; a key's hash picks its cell.
CELLS = 1 << 14
VIRTUAL_NODES = 64
# Rows of one ring cell are ranked in this many groups, so a repeated key does not meet in one task.
SALTS = 16


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, seed: int = 42) -> np.ndarray:
    """Owner of each cell: the first virtual node at or after it, clockwise.

    A shard's virtual nodes depend on its own number alone, so adding a shard
    only takes cells over to the new one.
    """
    owner = np.full(CELLS, -1, dtype=np.int64)
    for shard in range(shards):
        spots = np.random.default_rng((seed, shard)).integers(0, CELLS, virtual_nodes)
        free = spots[owner[spots] < 0]
        owner[free] = shard
    if (owner < 0).all():
        raise ValueError("a ring needs at least one shard")
    nodes = np.flatnonzero(owner >= 0)
    return owner[nodes[np.searchsorted(nodes, np.arange(CELLS)) % len(nodes)]]


def assign_cells(counts: np.ndarray, owner: np.ndarray, capacity: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """Deal the keys counted in each cell to shards, none above its capacity.

    All cells first fill their own shard in ring order; what a full shard
    can't take continues clockwise to the next shard with room. Returns
    (cell, first rank, end rank, shard, first slot) runs.
    """
    free = [int(c) for c in capacity]
    filled = [0] * len(free)
    runs = []
    waiting: list[tuple[int, int, int]] = []

    def put(cell: int, rank: int, end: int, shard: int) -> int:
        n = min(end - rank, free[shard])
        if n:
            runs.append((cell, rank, rank + n, shard, filled[shard]))
            free[shard] -= n
            filled[shard] += n
        return rank + n

    for cell in np.flatnonzero(counts):
        end = int(counts[cell])
        rank = put(int(cell), 0, end, int(owner[cell]))
        if rank < end:
            waiting.append((int(cell), rank, end))
    for cell, rank, end in waiting:
        step = 1
        while rank < end and step < CELLS:
            rank = put(cell, rank, end, int(owner[(cell + step) % CELLS]))
            step += 1
        for shard in range(len(free)):  # shards whose virtual nodes were all taken by others
            rank = put(cell, rank, end, shard)
    return runs


def shard_rows(df: DataFrame, key: str, shards: int = 16, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Put every row into a shard so that shard sizes differ by one row at most.

    Adds the row address (``_from_file``, ``_from_row``), ``shard`` (from 0) and ``slot``
    (the row's place in its shard, gapless from 0) to the columns of ``df``.
    A key's hash picks its place on the ring, whose next virtual node names
    its shard; keys that overflow a full shard continue clockwise. Null keys
    hash like any other value. A key that repeats, however often, is spread by
    its rows' addresses: its rows may land in several shards only when a shard
    is full. Columns named ``shard`` or ``slot`` are replaced. An empty table
    gives an empty result.

    Only counts per ring cell and salt reach the driver: at most
    ``CELLS * SALTS`` numbers, whatever the table's size.
    """
    spark = df.sparkSession
    named = [c for c in df.columns if c not in ("shard", "slot")]
    rows = stored(
        with_row_address(df).select(
            *named,
            *ADDRESS,
            F.pmod(F.xxhash64(F.col(key)), F.lit(CELLS)).cast("int").alias("_cell"),
            F.pmod(F.xxhash64(*ADDRESS), F.lit(SALTS)).cast("int").alias("_salt"),
        ),
        "ring",
    )
    counted = rows.groupBy("_cell", "_salt").agg(F.count("*").alias("n")).toPandas().sort_values(["_cell", "_salt"])
    counted["first"] = counted.groupby("_cell")["n"].cumsum() - counted["n"]
    counts = np.bincount(counted["_cell"], weights=counted["n"], minlength=CELLS).astype(np.int64)
    total = int(counts.sum())
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    runs = pd.DataFrame(
        assign_cells(counts, ring(shards, virtual_nodes), capacity),
        columns=["_cell", "_from", "_to", "shard", "_slot"],
    )
    # A run may cover several salts and a salt several runs: cut both at each other's edges.
    both = counted.merge(runs, on="_cell")
    both = both[(both["first"] < both["_to"]) & (both["first"] + both["n"] > both["_from"])]
    pieces = pd.DataFrame({
        "_cell": both["_cell"], "_salt": both["_salt"], "shard": both["shard"],
        "_low": np.maximum(both["_from"] - both["first"], 0),
        "_high": np.minimum(both["_to"] - both["first"], both["n"]),
        "_base": both["_slot"] + both["first"] - both["_from"],
    })
    dealt = spark.createDataFrame(
        pieces.to_dict("records"), "_cell int, _salt int, shard int, _low long, _high long, _base long"
    )
    rank = F.row_number().over(Window.partitionBy("_cell", "_salt").orderBy(*ADDRESS)) - 1
    return (
        rows.withColumn("_rank", rank.cast("long"))
        .join(F.broadcast(dealt), ["_cell", "_salt"])
        .filter("_rank >= _low AND _rank < _high")
        .select(*named, *ADDRESS, "shard", (F.col("_base") + F.col("_rank")).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size and the CRC-32 of its text."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shard_rows(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
        ),
        "doc_id",
        shards,
    ).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
