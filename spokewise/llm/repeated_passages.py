"""Long passages that occur twice, found in run-compressed Burrows-Wheeler transforms."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spokewise.llm.common import ADDRESS, bit_filter, is_set, stored, with_row_address
from spokewise.sources.tables import read_table

# Bytes that decide where a passage is looked up: the smallest hash of this many bytes in a row.
GRAM = 64
# Bits of a place among the bytes looked at together, and the number of window starts among these.
PLACE_BITS = 18
CHUNK = (1 << PLACE_BITS) - 4096
# Bits of the filter that holds repeated keys: 16 MB at any corpus size.
FILTER_BITS = 27
# Bytes of one index, on average, and of the pieces with one key in it, at most.
INDEXED, CROWDED = 1 << 18, 1 << 20
# Bytes packed into one number, at 9 bits each so that 0 marks the end of a text.
PACKED = 7
BYTES = np.random.default_rng(64).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of some texts, with the suffixes at both ends of each run.

    Two neighbours in the order of suffixes that follow the same byte stay
    neighbours when that byte is put before them. So a suffix's match with its
    neighbour ends where that of the suffix one byte longer does, unless a run
    ends between them. Only there are matches measured.
    """

    def __init__(self, texts: list[bytes]):
        gap = bytes(PACKED)
        sizes = np.array([len(t) for t in texts])
        self.starts = np.concatenate(([0], np.cumsum(sizes + PACKED)[:-1])) + PACKED
        joined = np.frombuffer(gap + b"".join(t + gap for t in texts), dtype=np.uint8).astype(np.int64) + 1
        self.left = np.zeros(len(joined), dtype=np.int64)  # bytes up to the end of the text
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = np.repeat(self.starts, sizes) + inside
        self.left[places] = np.repeat(sizes, sizes) - inside
        joined[self.left == 0] = 0
        n = len(joined) - PACKED + 1
        self.packed = np.zeros(len(joined), dtype=np.int64)
        for k in range(PACKED):
            self.packed[:n] = self.packed[:n] << 9 | joined[k : k + n]
        order = self._order(places)
        before = joined[order - 1]
        edges = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
        self.run_bytes, self.run_edges = before[np.append(0, edges)] - 1, edges
        self.tails, self.heads = order[edges - 1], order[edges]
        self.first, self.last = order[0], order[-1]

    def _order(self, places: np.ndarray) -> np.ndarray:
        """Suffixes in ascending order, equal ones by place; those still tied are sorted by twice as many bytes each time."""
        slots = np.arange(len(places))
        tied = order = places.copy()
        rank = np.zeros(len(self.left), dtype=np.int64)
        group, after, depth = np.zeros_like(places), self.packed[places], PACKED
        by = np.argsort(after)
        while True:
            tied, group, after = tied[by], group[by], after[by]
            place = np.arange(len(tied))
            old = np.append(True, group[1:] != group[:-1])
            slot = group + place - np.maximum.accumulate(np.where(old, place, 0))
            order[slot] = tied
            new = old | np.append(True, after[1:] != after[:-1])
            group = np.maximum.accumulate(np.where(new, slot, 0))
            rank[tied] = group + 1
            single = new & np.append(new[1:], True)
            equal = ~single & (self.left[tied] < depth)
            same = tied[equal]
            order[slots[slot[equal]]] = same[np.argsort(group[equal] * len(self.left) + same)]
            more = ~single & ~equal
            tied, group = tied[more], group[more]
            if not len(tied):
                return order
            after = rank[tied + depth]
            by = np.argsort(group * (len(places) + 1) + after)
            depth *= 2

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at ``a`` and ``b`` have in common."""
        out = np.zeros(len(a), dtype=np.int64)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = self.packed[a[open_] + out[open_]], self.packed[b[open_] + out[open_]]
            out[open_] += sum((x >> 9 * k == y >> 9 * k).astype(np.int64) for k in range(PACKED))
            open_ = open_[(x == y) & (x & 511 > 0)]
        return np.minimum(out, np.minimum(self.left[a], self.left[b]))

    def matching_statistics(self) -> np.ndarray:
        """For each place, the length of the longest match that starts there and anywhere else."""
        common = self._common(self.tails, self.heads)
        place = np.arange(len(self.left))
        ends = np.zeros(len(self.left), dtype=np.int64)
        for sampled, alone in ((self.heads, self.first), (self.tails, self.last)):
            end = np.zeros(len(self.left), dtype=np.int64)
            end[sampled] = sampled + common
            end[alone] = alone
            ends = np.maximum(ends, end[np.maximum.accumulate(np.where(end > 0, place, 0))])
        return np.where(self.left > 0, ends - place, 0)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def repeated_starts(texts: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """(text, first, end): runs of places where ``least`` bytes start that start elsewhere, too."""
    index = RunLengthIndex(texts)
    for a, b in zip(*_runs(index.matching_statistics() >= least)):
        text = int(np.searchsorted(index.starts, a, "right")) - 1
        yield text, int(a - index.starts[text]), int(b - index.starts[text])


def _window_keys(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of each window of ``least`` bytes, and the hashes of twice ``GRAM`` bytes in a row.

    The key is the smallest hash of ``GRAM`` bytes in a row within the window,
    with the first place of that hash as its last bits.
    """
    h, done, factor = BYTES[data], 1, 0x9E3779B97F4A7C15
    while done < GRAM:
        h = h[:-done] * np.uint64(factor) + h[done:]
        factor, done = factor * factor % (1 << 64), done * 2
    double = (h[:-GRAM] * np.uint64(factor) + h[GRAM:]) * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    h = h * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(h), dtype=np.uint64)
    width, done = least - GRAM + 1, 1
    while done * 2 <= width:
        h, done = np.minimum(h[:-done], h[done:]), done * 2
    return np.minimum(h[: len(h) - (width - done)], h[width - done :]), double


def _parts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple]:
    """Runs of windows with one key and place, for parts of the texts at a time.

    Yields some rows and of each run its row, its offset in the text, its start
    and end in the part, its key, and the hashes of twice ``GRAM`` bytes that
    start and end with those of the key; and the part. A window reaches
    ``GRAM`` bytes beyond those of its key on one side at least. So where a
    window repeats, one of the two hashes does.
    """

    def cut(rows: list[tuple]) -> Iterator[tuple]:
        data = b"".join(r[-1] for r in rows)
        sizes = np.array([len(r[-1]) for r in rows])
        ends = np.cumsum(sizes)
        address = np.array([r[:2] for r in rows], dtype=np.int64).reshape(-1, 2)
        for at in range(0, len(data) - least + 1, CHUNK):
            part = data[at : at + CHUNK + least - 1]
            keys, double = _window_keys(np.frombuffer(part, dtype=np.uint8), least)
            place = np.arange(at, at + len(keys))
            row = np.searchsorted(ends, place, "right")
            whole = place + least <= ends[row]
            new = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))
            starts = np.flatnonzero(new & whole)
            last = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)
            row, keys = row[starts], keys[starts]
            gram = (keys & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
            sides = double[np.minimum(gram, len(double) - 1)], double[np.maximum(gram - GRAM, 0)]
            yield address[row], starts + at - (ends - sizes)[row], starts, last + least, (keys >> np.uint64(PLACE_BITS)).astype(np.int64), sides, part

    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns[:-1]), batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()):
            held.append(row)
            size += len(row[-1])
            if size >= CHUNK:
                yield from cut(held)
                held, size = [], 0
    yield from cut(held)


def _pieces(batches: Iterator[pa.RecordBatch], least: int, known: np.ndarray) -> Iterator[tuple]:
    """Pieces of text whose windows have one key and may repeat: (address, offset, key, size, start), and the part that holds them."""
    for address, offset, starts, ends, keys, sides, part in _parts(batches, least):
        if len(starts):
            may = np.logical_or(*(is_set(known, (s >> np.uint64(64 - FILTER_BITS)).astype(np.int64)) for s in sides))
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] != ends[:-1] - least + 1)))
            last = np.append(first[1:], len(keys)) - 1
            kept = np.logical_or.reduceat(may, first)
            first, last = first[kept], last[kept]
            yield address[first], offset[first], keys[first], ends[last] - starts[first], starts[first], part


def _spots(file: np.ndarray, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Bit of the filter for a place in a text."""
    mixed = (file ^ file >> 29) * -7046029254386353131 + row
    mixed = (mixed ^ mixed >> 29) * -4658895280553007687 + start
    return (mixed * -7723592293110705685).view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def _crowded_runs(pieces: DataFrame, least: int) -> DataFrame:
    """Runs of repeated starts in different pieces that are too many for one index: every window of theirs is counted."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data in zip(*(c.to_pylist() for c in batch.columns)):
                for at in range(0, len(data) - least + 1, CHUNK):
                    some = range(at, min(at + CHUNK, len(data) - least + 1))
                    found = [xxh3_128_digest(data[i : i + least]) for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([piece] * len(some), pa.binary()), pa.array(some, pa.int64()), pa.array(found, pa.binary())],
                        names=["piece", "first", "window"],
                    )

    every = pieces.select("piece", "bytes").distinct().mapInArrow(windows, "piece binary, first long, window binary")
    repeated = every.groupBy("window").count().filter("count > 1").select("window")
    return every.join(repeated, "window").select("piece", "first", (F.col("first") + 1).alias("end"))


def remove_repeated_passages(docs: DataFrame, least: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by ``least`` bytes that start anywhere else, too.

    Texts are taken as UTF-8 bytes. A passage counts as repeated wherever else
    it starts, in the same text included, and all its places lose it. Matches
    don't cross texts. Returns per row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` and ``kept`` (the bytes left,
    which may cut a character). A null text is empty. Other columns are ignored,
    and an empty table gives an empty result.

    Windows of ``least`` bytes are dealt by their smallest hash of ``GRAM`` bytes,
    so equal ones meet. Neighbouring windows with one key make up a piece. Only
    pieces that may repeat are looked at again. Equal ones are merged, the rest
    goes into run-length indexes whose matching statistics show what repeats.
    Where one key has too many pieces for an index, their windows are counted.
    """
    if least < 3 * GRAM:
        raise ValueError(f"least must be {3 * GRAM} or more")
    rows = with_row_address(docs).select(*ADDRESS, F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    texts = rows.select(*ADDRESS, "text")

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, found, _ in _parts(batches, least):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["side"])

    repeated = texts.mapInArrow(sides, "side long").groupBy("side").count().filter("count > 1")
    known = bit_filter(repeated.select(F.shiftrightunsigned("side", 64 - FILTER_BITS).alias("place")), FILTER_BITS)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, offset, keys, size, start, part in _pieces(batches, least, known.value):
            digests = [xxh3_128_digest(part[a : a + n]) for a, n in zip(start.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(digests, pa.binary()), *map(pa.array, address.T), pa.array(offset), pa.array(size)],
                names=["key", "piece", *ADDRESS, "start", "size"],
            )

    found = stored(texts.mapInArrow(places, f"key long, piece binary, {ADDRESS[0]} long, {ADDRESS[1]} long, start long, size long"), "places")
    pieces = found.groupBy("key", "piece").agg(F.count("*").alias("n"), F.min(F.struct(*ADDRESS, "start")).alias("at"), F.first("size").alias("size"))
    pieces = stored(pieces, "pieces")
    copied = pieces.filter("n > 1").select("piece", F.lit(0).cast("long").alias("first"), (F.col("size") - least + 1).alias("end"))
    # A key with copies of one piece alone has no more to tell.
    per_key = pieces.groupBy("key").agg(F.count("*").alias("pieces"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    unsettled = stored(per_key.filter("pieces > 1 or n = 1").select("key", (F.col("size") > CROWDED).alias("crowded"), "size"), "open-keys")

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_spots(*(c.to_numpy() for c in batch.columns)).astype(np.int64))], names=["place"])

    firsts = pieces.join(unsettled.select("key"), "key", "left_semi").select(*(f"at.{c}" for c in (*ADDRESS, "start")))
    chosen = bit_filter(firsts.mapInArrow(spots, "place long"), FILTER_BITS)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, offset, keys, size, start, part in _pieces(batches, least, known.value):
            kept = np.flatnonzero(is_set(chosen.value, _spots(*address.T, offset).astype(np.int64)))
            texts = [part[a : a + n] for a, n in zip(start[kept].tolist(), size[kept].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[kept]), pa.array(map(xxh3_128_digest, texts), pa.binary()), pa.array(texts, pa.binary())],
                names=["key", "piece", "bytes"],
            )

    def index(group: pa.Table) -> pa.Table:
        texts = dict(zip(group["piece"].to_pylist(), group["bytes"].to_pylist()))  # some may have come twice
        names = list(texts)
        runs = [(names[i], a, b) for i, a, b in repeated_starts(list(texts.values()), least)]
        columns = list(zip(*runs)) or [()] * 3
        return pa.table({n: pa.array(c, k) for n, c, k in zip(("piece", "first", "end"), columns, (pa.binary(), pa.int64(), pa.int64()))})

    total = unsettled.filter("not crowded").agg(F.sum("size")).first()[0] or 0
    bucket = F.pmod(F.xxhash64("key"), F.lit(total // INDEXED + 1))
    whole = texts.mapInArrow(contents, "key long, piece binary, bytes binary")
    indexed = (
        whole.join(unsettled.filter("crowded"), "key", "left_anti").groupBy(bucket.alias("bucket"))
        .applyInArrow(index, "piece binary, first long, end long")
    )
    matched = copied.union(indexed)
    if not unsettled.filter("crowded").isEmpty():
        matched = matched.union(_crowded_runs(whole.join(unsettled.filter("crowded"), "key", "left_semi"), least))
    matched = stored(matched, "repeated-runs")
    # One row per piece, so that a piece with many copies and many runs doesn't give a row for each pair of them.
    runs = matched.groupBy("piece").agg(F.collect_set(F.struct("first", "end")).alias("runs"))
    spans = F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("a"), (F.col("start") + r["end"] + least - 1).alias("b")))
    covered = found.join(runs, "piece").groupBy(*ADDRESS).agg(F.flatten(F.collect_list(spans)).alias("covered"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("covered")):
                depth = np.zeros(len(data) + 1, dtype=np.int32)
                if spans.is_valid:
                    np.add.at(depth, spans.values.field("a").to_numpy(), 1)
                    np.add.at(depth, spans.values.field("b").to_numpy(), -1)
                starts, ends = _runs(np.cumsum(depth[:-1]) > 0)
                edges = [0, *(x for ab in zip(starts.tolist(), ends.tolist()) for x in ab), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*out) if out else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    joined = rows.join(covered, ADDRESS, "left").select("doc_id", "text", "covered")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that repeat."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")
