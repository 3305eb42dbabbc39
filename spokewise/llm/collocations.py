"""Phrases whose words occur together unusually often, from stripes: each prefix with a counter of its next words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spokewise.llm.common import bit_filter, is_set, stored
from spokewise.sources.tables import read_table

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Lower-case ASCII letters, one character for all ends of pieces and one for all gaps between words.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS + b"\t", bytes(range(97, 123)) + b"." * len(PIECE_ENDS) + b" ")
# Words counted at a time in a task, and taken from one text at a time. Twice PART has to fit WORD_BITS, and three word numbers a long.
TOKENS, PART, WORD_BITS = 1 << 22, 1_000_000, 21
# The stripe of a prefix that makes up more than one in this many words is dealt to so many sections, by its next words.
COMMON, SECTIONS = 1000, 64
# Next words in one row of a stripe, at most.
ENTRIES = 256
# Bits of the filter that holds frequent phrases: 16 MB at any corpus size.
FILTER_BITS = 27

STRIPE = "lang string, prefix string, section int, next string, counts binary"
PHRASE = "lang string, phrase string, size int, f long"
RESULT = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _places(words: list[np.ndarray]) -> np.ndarray:
    """Bit of the filter for phrases, given the hashes of their first words, second words and so on."""
    value = words[0]
    for word in words[1:]:
        value = (value ^ value >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word
    return (value * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _packed(edges: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The counts between two edges as bytes of one value."""
    buffers = [None, pa.py_buffer((edges * 8).astype(np.int32)), pa.py_buffer(counts.astype(np.int64))]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)


def _stripes(
    lang: str, texts: list[np.ndarray], words: list[bytes], size: int, known: tuple[np.ndarray, np.ndarray] | None
) -> pa.RecordBatch | None:
    """Stripes of the phrases of ``size`` words in ``texts``, given as word numbers with 0 between pieces.

    ``known`` has the filter of frequent phrases one word shorter and the places of common ones.
    """
    t = np.concatenate(texts)
    n = len(t) - size + 1
    if n <= 0:
        return None
    hashes = np.array([xxh64_intdigest(w) for w in words], dtype=np.uint64)
    whole = np.logical_and.reduce([t[k : k + n] > 0 for k in range(size)])
    if known:
        # A frequent phrase starts and ends with frequent phrases one word shorter.
        held = is_set(known[0], _places([hashes[t[k : k + n + 1]] for k in range(size - 1)]))
        whole &= held[:-1] & held[1:]
    at = np.flatnonzero(whole)
    if not len(at):
        return None
    prefix = np.zeros(len(at), dtype=np.int64)
    for k in range(size - 1):
        prefix = prefix << WORD_BITS | t[at + k]
    if size > 3:
        prefix = np.unique(prefix, return_inverse=True)[1]
    _, first, counts = np.unique(prefix << WORD_BITS | t[at + size - 1], return_index=True, return_counts=True)
    prefix, at = prefix[first], at[first]
    section = (hashes[t[at + size - 1]] % np.uint64(SECTIONS)).astype(np.int64)
    if known:
        section[~np.isin(_places([hashes[t[at + k]] for k in range(size - 1)]), known[1])] = 0
    order = np.lexsort((section, prefix))
    prefix, section, at, counts = prefix[order], section[order], at[order], counts[order]
    new = np.concatenate(([True], (np.diff(prefix) != 0) | (np.diff(section) != 0)))
    place = np.arange(len(at))
    starts = np.flatnonzero(new | ((place - np.maximum.accumulate(np.where(new, place, 0))) % ENTRIES == 0))
    names = pa.array(words, pa.binary()).cast(pa.string())
    parts = [names.take(pa.array(t[at[starts] + k])) for k in range(size - 1)]
    edges = np.append(starts, len(at)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(starts), pa.string()),
            pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(starts), pa.string()),
            pa.array(section[starts], pa.int32()),
            pc.binary_join(pa.ListArray.from_arrays(pa.array(edges), names.take(pa.array(t[at + size - 1]))), " "),
            _packed(edges, counts),
        ],
        names=["lang", "prefix", "section", "next", "counts"],
    )


def _merged_stripes(texts: DataFrame, size: int, known: tuple[Broadcast, np.ndarray] | None, least: int) -> DataFrame:
    """Phrases of ``size`` words that occur at least ``least`` times, and one row per language and section with a null phrase and the total."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = (known[0].value, known[1]) if known else None

        def emit() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                rows = _stripes(lang, found, list(numbers), size, shorter)
                yield from (rows.slice(i, 10_000) for i in range(0, rows.num_rows if rows else 0, 10_000))

        def fresh() -> defaultdict:
            """Gives each new word the next number; ends of pieces have 0."""
            numbers = defaultdict()
            numbers.default_factory = numbers.__len__
            numbers[b"."] = 0
            return numbers

        held, numbers, n = defaultdict(list), fresh(), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                words = text.translate(PLAIN).replace(b".", b" . ").split()
                for start in range(0, len(words), PART):
                    part = words[start : start + PART + size - 1]
                    held[lang].append(np.fromiter(map(numbers.__getitem__, part), np.int64, len(part)))
                    held[lang].append(np.zeros(1, dtype=np.int64))
                    n += len(part)
                    if n >= TOKENS or len(numbers) > PART:
                        yield from emit()
                        held, numbers, n = defaultdict(list), fresh(), 0
        yield from emit()

    def close(rows: pa.RecordBatch, edges: np.ndarray, ids: np.ndarray, merged: pa.Table) -> pa.RecordBatch:
        """Frequent phrases of the stripes that begin at ``edges``, from their merged entries."""
        counts = merged["n_sum"].to_numpy()
        often = np.flatnonzero(counts >= least)
        first = pa.array(edges[ids[often]])
        phrase = merged["next"].combine_chunks().take(pa.array(often))
        if size > 1:
            phrase = pc.binary_join_element_wise(rows["prefix"].take(first), phrase, " ")
        columns = [rows["lang"].take(first), phrase, pa.array([size] * len(often), pa.int32()), pa.array(counts[often])]
        if size == 1:
            totals = np.zeros(len(edges), dtype=np.int64)
            np.add.at(totals, ids, counts)
            more = [rows["lang"].take(pa.array(edges)), pa.nulls(len(edges), pa.string()), pa.array([0] * len(edges), pa.int32()), pa.array(totals)]
            columns = [pa.concat_arrays(c) for c in zip(columns, more)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "f"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last stripe of a batch may go on in the next one, so it is carried over as one merged row.
        rest = None
        for batch in chain(batches, [None]):
            rows = pa.concat_batches([r for r in (rest, batch) if r]) if rest or batch else None
            if not rows:
                continue
            new = np.logical_or.reduce([pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy(zero_copy_only=False) for c in rows.columns[:3]])
            edges = np.concatenate(([0], np.flatnonzero(new) + 1))
            ids = np.repeat(np.concatenate(([0], np.cumsum(new))), pc.binary_length(rows["counts"]).to_numpy() // 8)
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), dtype=np.int64)
            entries = pa.table({"id": ids, "next": pc.split_pattern(rows["next"], " ").flatten(), "n": counts})
            merged = entries.group_by(["id", "next"], use_threads=False).aggregate([("n", "sum")])
            ids = merged["id"].to_numpy()
            if batch:
                last = merged.filter(pa.array(ids == len(edges) - 1))
                words = pa.ListArray.from_arrays(pa.array([0, last.num_rows], pa.int32()), last["next"].combine_chunks())
                merged_counts = pa.array([last["n_sum"].to_numpy().tobytes()], pa.binary())
                key = rows.slice(rows.num_rows - 1)
                rest = pa.RecordBatch.from_arrays([*key.columns[:3], pc.binary_join(words, " "), merged_counts], schema=rows.schema)
                done = ids < len(edges) - 1
                merged, ids, edges = merged.filter(pa.array(done)), ids[done], edges[:-1]
            yield close(rows, edges, ids, merged)

    own = ["lang", "prefix", "section"]
    return texts.mapInArrow(count, STRIPE).repartition(*own).sortWithinPartitions(*own).mapInArrow(merge, PHRASE)


def _phrase_filter(phrases: DataFrame, words: int) -> tuple[Broadcast, np.ndarray]:
    """A bit for each phrase, and the places of those that are common among ``words`` words.

    Other phrases may share a bit, which costs work but changes no count.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [p.split(b" ") for p in batch.column("phrase").cast(pa.binary()).to_pylist()]
            found = _places([np.array([xxh64_intdigest(w) for w in column], dtype=np.uint64) for column in zip(*words)]) if words else []
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["place"])

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("phrase").mapInArrow(places, "place long")

    common = placed(phrases.filter(F.col("f") * COMMON > words)).toArrow()["place"].to_numpy()
    return bit_filter(placed(phrases), FILTER_BITS), common


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, first: int = 2000, covered_percent: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``first`` phrases of 2 to ``longest`` (at most 4) words, by how firmly their parts belong together.

    ASCII letters count as lower-case; ``. , ; : ! ?`` and line ends part the
    text into pieces, blanks and tabs part words. A phrase that occurs ``a``
    times, cut into parts that occur ``l`` and ``r`` times, scores
    floor(2000000 * a / (l + r)); its weakest cut counts, the earliest one on a
    tie. Phrases that occur fewer than ``least`` times are left out, as are those
    inside a longer one that occurs ``covered_percent`` per cent as often.
    ``n`` is the number of words in the language. A null language is ``und``;
    null and empty texts hold no word, other columns are ignored, and an empty
    table gives an empty result.

    Phrases are counted by length. Every task adds up its own stripes, which are
    then merged word by word. From two words on, only occurrences are counted
    whose shorter parts are frequent, as no other phrase can be.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    levels, known = [], None
    for size in range(1, longest + 1):
        levels.append(stored(_merged_stripes(texts, size, known, least), "phrases"))
        if size == 1:
            totals = levels[0].filter("phrase is null").groupBy("lang").agg(F.sum("f").alias("n"))
            total = totals.agg(F.sum("n")).first()[0] or 0
        if size < longest:
            known = _phrase_filter(levels[-1].filter("phrase is not null"), total)
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    found = found.filter("phrase is not null").withColumn("words", F.split("phrase", " "))

    def part(start, size) -> F.Column:
        return F.array_join(F.slice("words", start, size), " ")

    size = F.col("size")
    inside = found.filter(size > 2).select("lang", "f", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"))
    covers = inside.groupBy("lang", "phrase").agg(F.max("f").alias("most"))
    lone = found.filter(size > 1).join(covers, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("most") * 100 < F.col("f") * covered_percent, F.lit(True))
    )
    cut = F.col("cut")
    cuts = lone.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "cut", part(F.lit(1), cut).alias("left"), part(cut + 1, size - cut).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div cast(l + r as decimal(20,0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select(
        "lang", "phrase", "a", "best.score", "best.l", "best.r"
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that no task ranks all phrases of a large one.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).filter(F.col("rank") <= first)
    return scored.join(totals, "lang").select(*RESULT)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
