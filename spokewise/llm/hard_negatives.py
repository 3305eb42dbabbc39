"""Hard negatives from Hilbert-ordered blocks of vectors, chosen by interval bounds on their scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.common import stored
from spokewise.sources.tables import read_table, scratch_dir

# Rows with a common zone map, rows that a task holds at a time, and shelves whose zone maps are looked through together.
BLOCK, SHELF, AISLE = 1024, 65_536, 64
# Components that place a vector on the curve (those that vary most), and bits of each.
CURVE_DIMS, CURVE_BITS = 8, 7
# Anchors compared with a shelf at a time.
ANCHORS = 64
ANY = 1 << 62

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
INDEX = "shelf int, block int, vec_id long, label long, vector binary, high binary, labels binary, zone boolean"
NEEDED = "shelf int, blocks binary, anchor_id long, label long, vector binary, windows array<struct<slot:long,low:long,high:long>>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (values of ``bits`` bits), after Skilling (2004)."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(-1, width)


def _padded(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    sizes = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _record(schema: str, **columns) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    named = [part.split(" ", 1) for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns[n], pa.Array) else pa.array(c, kinds[k]) for n, k in named], names=[n for n, _ in named]
    )


class BlockIndex:
    """Vectors in the order of a Hilbert curve, stored as Parquet in shelves of blocks.

    Near vectors share a block, which keeps the range of each component in the
    block narrow. These ranges are the block's zone map: they bound the score
    that any of its vectors can reach with an anchor.
    """

    def __init__(self, rows: DataFrame, spread: list, n: int):
        self.width = width = len(spread)
        largest = max(r.top for r in spread)
        # Doubles hold sums exactly up to 2**53.
        self.kind = np.float64 if width * largest * largest < 1 << 53 else np.int64
        axes = sorted(range(width), key=lambda i: (-(spread[i].deviation or 0), i))[:CURVE_DIMS]
        middle = np.array([spread[i].mean for i in axes])
        scale = np.array([(1 << CURVE_BITS) / (5 * (spread[i].deviation or 1)) for i in axes])

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _padded(batch.column("vector"), width)
                cells = np.clip((vectors[:, axes] - middle) * scale + (1 << CURVE_BITS) / 2, 0, (1 << CURVE_BITS) - 1)
                yield _record(
                    "place long, vec_id long, label long, vector binary", place=hilbert_keys(cells, CURVE_BITS),
                    vec_id=batch.column("vec_id"), label=batch.column("label"), vector=[v.tobytes() for v in vectors],
                )

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shelf, block, held = TaskContext.get().partitionId(), 0, None
            for batch in batches:
                held = pa.concat_batches([held, batch]) if held else batch
                while held.num_rows >= BLOCK:
                    yield from shelve(shelf, block, held.slice(0, BLOCK))
                    held, block = held.slice(BLOCK), block + 1
            if held:
                yield from shelve(shelf, block, held)

        def shelve(shelf: int, block: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            none, n = pa.nulls(rows.num_rows, pa.binary()), rows.num_rows
            yield _record(INDEX, shelf=[shelf] * n, block=[block] * n, vec_id=rows["vec_id"], label=rows["label"],
                          vector=rows["vector"], high=none, labels=none, zone=[False] * n)
            x = _matrix(rows["vector"], width)
            yield _record(INDEX, shelf=[shelf], block=[block], vec_id=[None], label=[None], vector=[x.min(axis=0).tobytes()],
                          high=[x.max(axis=0).tobytes()], labels=[np.unique(rows["label"].to_numpy()).tobytes()], zone=[True])

        order = ["place", "vec_id"]
        placed = rows.mapInArrow(place, "place long, vec_id long, label long, vector binary")
        path = scratch_dir(rows.sparkSession, "vector-blocks")
        placed.repartitionByRange(-(-n // SHELF), *order).sortWithinPartitions(*order).mapInArrow(cut, INDEX).write.partitionBy("zone").parquet(path)
        both = rows.sparkSession.read.schema(INDEX).parquet(path)
        self.rows, self.zones = both.filter("not zone").drop("zone"), both.filter("zone").drop("zone")
        self.aisles = self.zones.agg(F.max("shelf")).first()[0] // AISLE + 1

    def _choose(self, asked: DataFrame, same: bool) -> DataFrame:
        """For each anchor, the shelves and blocks whose vectors may score within one of its windows."""
        width, kind = self.width, self.kind

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for maps, rows in _shelved(batches, "aisle"):
                low, high = (_matrix(maps[c], width).astype(kind) for c in ("vector", "high"))
                labels = [set(np.frombuffer(b, dtype=np.int64).tolist()) for b in maps["labels"].to_pylist()]
                shelves, blocks = maps["shelf"].to_numpy(), maps["block"].to_numpy()
                for start in range(0, rows.num_rows, ANCHORS):
                    part = rows.slice(start, ANCHORS)
                    a = _matrix(part["vector"], width).astype(kind)
                    up, down = np.maximum(a, 0), np.minimum(a, 0)
                    most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
                    picked, out = [], []
                    for i, (label, windows) in enumerate(zip(part["label"].to_pylist(), part["windows"].to_pylist())):
                        fits = np.zeros(len(low), dtype=bool)
                        for w in windows:
                            fits |= (most[i] >= w["low"]) & (least[i] <= w["high"])
                        near = np.array([z for z in np.flatnonzero(fits) if (label in labels[z] if same else labels[z] != {label})], dtype=np.int64)
                        for shelf in np.unique(shelves[near]):
                            picked.append(i)
                            out.append((shelf, blocks[near[shelves[near] == shelf]].astype(np.int32).tobytes()))
                    chosen = part.take(pa.array(picked, pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s for s, _ in out], pa.int32()), pa.array([b for _, b in out], pa.binary()),
                         *(chosen[c] for c in ("anchor_id", "label", "vector", "windows"))],
                        names=["shelf", "blocks", "anchor_id", "label", "vector", "windows"],
                    )

        maps = self.zones.withColumn("aisle", F.floor(F.col("shelf") / AISLE).cast("int"))
        everywhere = asked.drop("shelf").withColumn("aisle", F.explode(F.sequence(F.lit(0), F.lit(self.aisles - 1))))
        return stored(_beside(maps, everywhere, "aisle").mapInArrow(choose, NEEDED), "chosen-blocks")

    def _scan(self, needed: DataFrame, same: bool, keep: int) -> DataFrame:
        """(anchor_id, slot, vec_id, score): the ``keep`` best rows of each shelf in each window."""
        width, kind = self.width, self.kind
        schema = "anchor_id long, slot long, vec_id long, score long"

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for held, rows in _shelved(batches, "shelf"):
                x = _matrix(held["vector"], width).astype(kind)
                ids, labels, own = (held[c].to_numpy() for c in ("vec_id", "label", "block"))
                for start in range(0, rows.num_rows, ANCHORS):
                    part, out = rows.slice(start, ANCHORS), []
                    scores = (_matrix(part["vector"], width).astype(kind) @ x.T).astype(np.int64)
                    wanted = zip(*(part[c].to_pylist() for c in ("anchor_id", "label", "blocks", "windows")))
                    for s, (anchor, label, blocks, windows) in zip(scores, wanted):
                        fits = (labels == label) & (ids != anchor) if same else labels != label
                        if blocks is not None:
                            fits &= np.isin(own, np.frombuffer(blocks, dtype=np.int32))
                        rest = np.flatnonzero(fits)
                        for w in windows:
                            found = rest[(s[rest] >= w["low"]) & (s[rest] <= w["high"])]
                            if len(found) > keep:
                                found = found[s[found] >= np.partition(s[found], -keep)[-keep]]
                            found = found[np.lexsort((ids[found], -s[found]))[:keep]]
                            out.extend((anchor, w["slot"], i, v) for i, v in zip(ids[found].tolist(), s[found].tolist()))
                    columns = list(zip(*out)) or [()] * 4
                    yield _record(schema, **dict(zip(("anchor_id", "slot", "vec_id", "score"), columns)))

        return _beside(self.rows, needed, "shelf").mapInArrow(scan, schema)

    def best(self, asked: DataFrame, same: bool, keep: int) -> DataFrame:
        """The ``keep`` best rows in each window of each anchor: highest score, then smallest id.

        ``asked`` holds (anchor_id, label, vector, shelf, windows). The anchor's
        own shelf is searched first; the worst of ``keep`` rows found there is a
        bound that spares most other blocks.
        """
        near = self._scan(asked.withColumn("blocks", F.lit(None).cast("binary")), same, keep)
        bounds = (
            near.groupBy("anchor_id", "slot").agg(F.min("score").alias("low"), F.count("*").alias("n")).filter(F.col("n") >= keep)
            .groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "low"))).alias("bounds"))
        )
        raised = F.transform("windows", lambda w: F.struct(
            w["slot"].alias("slot"), F.greatest(w["low"], F.try_element_at("bounds", w["slot"])).alias("low"), w["high"].alias("high")
        ))
        asked = asked.join(bounds, "anchor_id", "left").withColumn("windows", raised).drop("bounds")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
        return self._scan(self._choose(asked, same), same, keep).withColumn("rank", rank).filter(F.col("rank") <= keep)


def _beside(held: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """Rows of both, dealt by ``key``; those of ``held`` come before those of ``asked``."""
    both = held.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartition(key).sortWithinPartitions(key, "asks")


def _shelved(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """What is held under a key, with some of the rows that ask for it at a time."""
    now, parts, held = None, [], None
    for batch in batches:
        keys, asks = batch.column(key).to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(keys) != 0) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            if start == end:
                continue
            if keys[start] != now:
                now, parts, held = keys[start], [], None
            part = batch.slice(start, end - start)
            if not asks[start]:
                parts.append(part)
            elif parts or held:
                if held is None:
                    held, parts = pa.concat_batches(parts), []
                yield held, part


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels within a window of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` (integer) and ``vector`` (integers);
    ``is_anchor`` picks anchors among its rows. A score is the inner product
    with the anchor; higher ones come first, ties by smaller id. Positives are
    the anchor's first ``positives`` other rows of its label. Negatives score
    from ``low_percent`` to ``high_percent`` per cent of the positive.

    Rows with a null label, a null vector or a null component take no part.
    Shorter vectors count as ending in zeros. Scores have to fit a long. Equal
    rows with different ids are all ranked; other columns are ignored, and an
    empty table gives an empty result.
    """
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda v: v.isNotNull())
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")).filter(usable)
    parts = rows.select(F.posexplode("vector").alias("i", "v")).groupBy("i")
    spread = parts.agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("deviation"), F.max(F.abs("v")).alias("top")).orderBy("i").collect()
    if not spread:
        return vectors.sparkSession.createDataFrame([], RESULT)
    index = BlockIndex(rows, spread, rows.count())
    anchors = index.rows.filter(is_anchor).select("shelf", F.col("vec_id").alias("anchor_id"), "label", "vector")

    def windows(*fields: Column) -> Column:
        return F.struct(*(f.cast("long").alias(n) for f, n in zip(fields, ("slot", "low", "high"))))

    first = index.best(anchors.withColumn("windows", F.array(windows(F.lit(0), F.lit(-ANY), F.lit(ANY)))), True, positives)
    first = stored(first.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole numbers n with low * p <= 100 * n <= high * p.
    low = F.expr(f"-((-positive_score * {low_percent} - pmod(-positive_score * {low_percent}, 100L)) div 100)")
    high = F.expr(f"(positive_score * {high_percent} - pmod(positive_score * {high_percent}, 100L)) div 100")
    ranges = first.groupBy("anchor_id").agg(F.collect_list(windows(F.col("positive_id"), low, high)).alias("windows"))
    found = index.best(anchors.join(ranges, "anchor_id"), False, negatives)
    named = found.select("anchor_id", F.col("slot").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return named.join(first, ["anchor_id", "positive_id"]).select(*(part.split()[0] for part in RESULT.split(", ")))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred, against all of them.

    Every seventh label is moved on by one, so that neighbours of other labels exist.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.filter(whole).select("vec_id", label.alias("label"), F.transform(x, lambda v: F.floor(v * 256)).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
