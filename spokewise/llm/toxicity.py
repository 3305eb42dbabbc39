"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine."""

from __future__ import annotations

import heapq
import math
from array import array
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StringType, StructField
from xxhash import xxh64_digest

from spokewise.llm.common import Remembered, add_from_text, count_terms, letter_runs
from spokewise.sources.tables import read_table

# Labelled documents indexed at most.
SAMPLE = 20_000
# A word can tell by itself or by each of its beginnings of these lengths.
STEMS = range(3, 9)
# Spark's xxhash64 starts from this.
SEED = 42
# A toxic example stops speaking for further terms once it holds this many chosen ones.
SPOKEN = 6
# Length of a vector's part for telling terms, where the part for all words has length 1.
TELLING = 3.0
NEIGHBOURS = 15
# A neighbour's vote is 1 / (VOTE - cosine), so that a copy outvotes all others.
VOTE = 1.005
# Texts compared with the examples at a time, and the share of examples from which on a term's weights lie in a dense matrix.
BATCH, COMMON = 128, 0.05
# Examples in a block, at most, and the number of examples that others are grouped around.
BLOCK, LEADERS = 512, 16
# Tokens whose terms each worker remembers.
TOKENS = 250_000
REJECTED = 0.7
# ASCII letters in lower case and blanks for all other ASCII characters: no word changes, but far fewer tokens differ.
LETTERS = bytes(ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)) + bytes(range(128, 256))


def word_terms(token: bytes) -> list[str]:
    """The words of a token, and their beginnings marked by a hyphen."""
    return [t for w in letter_runs(token.decode()) for t in (w, *(w[:n] + "-" for n in STEMS if n < len(w)))]


def _document_terms(tokens: list[bytes]) -> set[str]:
    return {t for token in set(tokens) for t in word_terms(token)}


class ChosenTerms:
    """Finds chosen terms in tokens, and remembers what each token holds."""

    def __init__(self, terms: set[str]):
        self.terms = terms

    def _find(self, token: bytes) -> tuple[str, ...]:
        return tuple(t for t in word_terms(token) if t in self.terms)

    def among(self, tokens: list[bytes]) -> set[str]:
        if "tokens" not in self.__dict__:
            self.tokens = Remembered(self._find, TOKENS)
        return {t for found in map(self.tokens.__getitem__, tokens) if found for t in found}


class VectorTerms(ChosenTerms):
    """Finds what vectors are made of: every word, and the telling terms once more, marked by a plus."""

    def _find(self, token: bytes) -> tuple[str, ...]:
        return (*letter_runs(token.decode()), *("+" + t for t in super(VectorTerms, self)._find(token)))


class TermWeights:
    """Texts as unit TF-IDF vectors.

    ``signs`` maps telling terms to their inverse document frequency, ``words``
    has the XXH64 digests of all words in ascending order and ``idf`` theirs.
    A vector has a part for telling terms and one for all words. Texts that
    share telling terms are close; without such terms, all words decide, so a
    copy of an example is always next to it.
    """

    def __init__(self, signs: dict[str, float], words: np.ndarray, idf: np.ndarray):
        self.signs = {t: i for i, t in enumerate(sorted(signs))}
        self.words = array("q", words.astype(np.int64).tobytes())
        self.idf = np.concatenate(([signs[t] for t in self.signs], idf))

    def _find(self, token: bytes) -> bytes:
        found = [self.signs[t] for t in word_terms(token) if t in self.signs]
        for word in letter_runs(token.decode()):
            key = int.from_bytes(xxh64_digest(word.encode(), SEED), "big", signed=True)
            at = bisect_left(self.words, key)
            if at < len(self.words) and self.words[at] == key:
                found.append(len(self.signs) + at)
        return array("i", found).tobytes()

    def vector(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a whole text and their weights: (1 + log count) * idf, each part scaled to its length."""
        if "tokens" not in self.__dict__:
            self.tokens = Remembered(self._find, TOKENS)
        found = np.frombuffer(b"".join(map(self.tokens.__getitem__, (text or b"").translate(LETTERS).split())), dtype=np.int32)
        at, counts = np.unique(found, return_counts=True)
        weights = (1 + np.log(counts)) * self.idf[at]
        edge = np.searchsorted(at, len(self.signs))
        for part, length in ((weights[:edge], TELLING), (weights[edge:], 1.0)):
            part *= length / (np.sqrt(part @ part) or 1)
        return at, (weights / (np.sqrt(weights @ weights) or 1)).astype(np.float32)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "tokens"}


class ExampleIndex:
    """Labelled examples, each with its vector under ``weights``, in an inverted index with block maxima.

    Similar examples lie side by side in blocks. For terms that many examples
    hold, each block has its largest weight. These give a bound on the cosine of
    any example in the block, and blocks whose bound is below the neighbours
    already found are skipped. So the neighbours are exact.
    """

    def __init__(self, weights: TermWeights, ids: list, toxic: list, terms: list[np.ndarray], values: list[np.ndarray]):
        self.weights = weights
        # Share of toxic documents among all examples.
        self.prior = (sum(toxic) + 0.5) / (len(toxic) + 1)
        rows = np.repeat(np.arange(len(terms), dtype=np.int32), [len(t) for t in terms])
        at = np.concatenate([np.empty(0, dtype=np.int32), *terms])
        values = np.concatenate([np.empty(0, dtype=np.float32), *values])
        held = np.bincount(at, minlength=len(weights.idf))
        common = np.flatnonzero(held > COMMON * len(terms))
        self.column = np.full(len(held), -1, dtype=np.int32)
        self.column[common] = np.arange(len(common))
        dense = np.zeros((len(common), len(terms)), dtype=np.float32)
        often = self.column[at] >= 0
        dense[self.column[at[often]], rows[often]] = values[often]
        self.place, self.edges = self._blocks(dense)
        self.dense = np.ascontiguousarray(dense[:, self.place])
        self.most = np.array([self.dense[:, a:b].max(axis=1) for a, b in zip(self.edges, self.edges[1:])]).reshape(len(self.edges) - 1, len(common)).T
        self.ids, self.labels = [ids[i] for i in self.place], np.array(toxic, dtype=np.float64)[self.place]
        moved = np.empty(len(terms), dtype=np.int32)
        moved[self.place] = np.arange(len(terms))
        rows, at, values = moved[rows[~often]], at[~often], values[~often]
        order = np.argsort(at, kind="stable")
        self.rows, self.values = rows[order], values[order]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(at, minlength=len(held)))))

    @staticmethod
    def _blocks(dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order in which each example is near others most like the same one of a few that differ, and the edges of blocks."""
        n = dense.shape[1]
        if not n:
            return np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
        nearest, group, leader = np.full(n, -1.0), np.zeros(n, dtype=np.int64), 0
        for k in range(LEADERS):
            alike = dense[:, leader] @ dense
            group[alike > nearest] = k
            nearest = np.maximum(nearest, alike)
            leader = int(nearest.argmin())
        order = np.argsort(group, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(group[order]) != 0))
        edges = [e for a, b in zip(first, np.append(first[1:], n)) for e in range(a, b, BLOCK)]
        return order, np.array([*edges, n])

    def neighbours(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and cosines of the ``NEIGHBOURS`` examples nearest to each vector; ties go to the example that came first."""
        asked = np.zeros((len(vectors), len(self.dense)), dtype=np.float32)
        found = np.zeros((len(vectors), len(self.ids)), dtype=np.float32)
        for own, rare, (terms, weights) in zip(asked, found, vectors):
            column = self.column[terms]
            own[column[column >= 0]] = weights[column >= 0]
            terms, weights = terms[column < 0], weights[column < 0]
            first, last = self.starts[terms], self.starts[terms + 1]
            lists = [slice(a, b) for a, b in zip(first.tolist(), last.tolist()) if a < b]
            if lists:
                values = np.concatenate([self.values[s] for s in lists]) * np.repeat(weights, last - first)
                rare += np.bincount(np.concatenate([self.rows[s] for s in lists]), values, len(rare))
        bound = asked @ self.most + np.maximum.reduceat(found, self.edges[:-1], axis=1)
        best = bound.argmax(axis=1)
        least = np.full(len(vectors), -1.0)
        seen = np.zeros(bound.shape, dtype=bool)
        # Each text's most promising block first; it tells which others can hold a nearer example.
        for promising in (True, False):
            for block, (a, b) in enumerate(zip(self.edges, self.edges[1:])):
                who = np.flatnonzero(best == block if promising else (bound[:, block] >= least - 1e-5) & (best != block))
                if len(who):
                    found[who, a:b] += asked[who] @ self.dense[:, a:b]
                    seen[who, block] = True
                    if promising and b - a >= NEIGHBOURS:
                        least[who] = np.partition(found[who, a:b], -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]
        found[~np.repeat(seen, np.diff(self.edges), axis=1)] = -1
        out = []
        for own, low in zip(found, least):
            rows = np.flatnonzero(own >= max(low - 1e-5, 1e-12))
            rows = rows[np.lexsort((self.place[rows], -own[rows].round(5)))[:NEIGHBOURS]]
            out.append((rows, own[rows]))
        return out

    def scores(self, texts: list[bytes | None]) -> list[tuple[float, list]]:
        """Share of toxic votes among each text's neighbours, weighted by closeness, and their ids.

        The prior has half a vote, and is the score of a text that shares no
        word with any example.
        """
        if not self.ids:
            return [(self.prior, []) for _ in texts]
        out = []
        for start in range(0, len(texts), BATCH):
            for rows, cosines in self.neighbours([self.weights.vector(t) for t in texts[start : start + BATCH]]):
                votes = 1 / (VOTE - np.minimum(cosines, 1).astype(np.float64))
                score = (votes @ self.labels[rows] + 0.5 * self.prior) / (votes.sum() + 0.5)
                out.append((float(score), [self.ids[r] for r in rows.tolist()]))
        return out


def explaining_terms(candidates: dict[str, int], held: list[list[str]], share: float, by_chance: float) -> set[str]:
    """Terms that toxic examples share beyond chance, taken greedily.

    ``candidates`` maps terms to the number of harmless examples that hold
    them, ``held`` has those of each toxic example. The most telling term goes first. An example that holds ``SPOKEN``
    chosen terms no longer counts for others, so the ordinary words of a toxic
    text that was copied many times aren't taken for signs of toxicity.
    """
    holders: dict[str, set[int]] = {t: set() for t in candidates}
    for i, found in enumerate(held):
        for term in found:
            holders[term].add(i)
    spoken, chosen = [0] * len(held), set()

    def gain(term: str) -> float:
        a, b = len(holders[term]), candidates[term]
        expected = (a + b) * share
        if a <= expected:
            return 0.0
        return 2 * a * math.log(a / expected) + (2 * b * math.log(b / (a + b - expected)) if b else 0.0)

    queue = [(-gain(t), t) for t in candidates]
    heapq.heapify(queue)
    while queue:
        value, term = heapq.heappop(queue)
        now = gain(term)
        if now <= by_chance:
            continue
        if -value > now + 1e-9:
            heapq.heappush(queue, (-now, term))
            continue
        chosen.add(term)
        for i in list(holders[term]):
            spoken[i] += 1
            if spoken[i] == SPOKEN:
                for other in held[i]:
                    holders[other].discard(i)
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", sample: int = SAMPLE) -> ExampleIndex:
    """Index at most ``sample`` labelled documents, picked by a hash of their id.

    Equal texts are one example, toxic if half of them are labelled so. Vectors
    hold all words of the examples, and once more the terms that their labels
    depend on beyond chance. Document frequencies, too, are those of the
    examples. Their texts stay in the tasks; only their vectors are collected.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    marked = labels.select(F.col(doc_id).alias("doc_id"), (F.col(toxic) > 0).cast("int").alias("toxic"))
    picked = marked.dropna().orderBy(F.xxhash64("doc_id", F.lit("toxicity")), "toxic").limit(sample)
    merged = named.join(F.broadcast(picked), "doc_id").groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("share"))
    examples = merged.select("doc_id", "text", (F.col("share") >= 0.5).cast("int").alias("toxic")).cache()
    size = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    if not bad or not good:
        examples.unpersist()
        index = ExampleIndex(TermWeights({}, np.empty(0), np.empty(0)), [], [], [], [])
        index.prior = (bad + 0.5) / (bad + good + 1)
        return index
    seen = count_terms(examples, "text", "toxic", _document_terms).groupBy("term").agg(
        F.sum(F.when(F.col("by") == "1", F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("by") == "0", F.col("n")).otherwise(0)).alias("b"),
    ).filter("a + b > 2").cache()
    share = bad / (bad + good)

    def surprise(n, expected):
        return F.when(n > 0, 2 * n * F.log(n / expected)).otherwise(0.0)

    n, a, b = F.col("a") + F.col("b"), F.col("a"), F.col("b")
    gain = surprise(a, n * share) + surprise(b, n * (1 - share))
    # Chance alone lifts the largest of this many values to about twice their number's logarithm.
    by_chance = 2 * math.log(max(seen.count(), 1)) + 2
    candidates = {r.term: r.b for r in seen.filter((a > n * share) & (gain > by_chance)).select("term", "b").collect()}
    seen.unpersist()
    context = docs.sparkSession.sparkContext
    finder = context.broadcast(ChosenTerms(set(candidates)))

    def hold(texts: list) -> list[pa.Array]:
        return [pa.array([sorted(finder.value.among((t or b"").split())) for t in texts], pa.list_(pa.string()))]

    held = add_from_text(examples.filter("toxic = 1").select("text"), "text", [StructField("held", ArrayType(StringType()))], hold)
    telling = explaining_terms(candidates, [r.held for r in held.collect()], share, by_chance)

    parts = context.broadcast(VectorTerms(telling))
    spread = count_terms(examples.withColumn("all", F.lit("")), "text", "all", lambda words: parts.value.among(words))
    sign = F.when(F.col("term").startswith("+"), F.expr("substring(term, 2)")).alias("sign")
    # As Arrow columns, digests of a million words take little of the driver's memory.
    spread = spread.select(F.xxhash64("term").alias("word"), sign, "n").toArrow()
    idf = np.log((bad + good + 1) / (spread["n"].to_numpy() + 1)) + 1
    words, is_word = spread["word"].to_numpy(), spread["sign"].is_null().to_numpy()
    signs = dict(zip(spread["sign"].drop_null().to_pylist(), idf[~is_word].tolist()))
    order = np.argsort(words[is_word])
    weights = TermWeights(signs, words[is_word][order], idf[is_word][order])
    shared = context.broadcast(weights)

    def vectors(texts: list) -> list[pa.Array]:
        found = [shared.value.vector(t) for t in texts]
        return [pa.array([x[k].tobytes() for x in found], pa.binary()) for k in range(2)]

    fields = [StructField(c, BinaryType()) for c in ("terms", "weights")]
    rows = add_from_text(examples, "text", fields, vectors).toArrow().sort_by("doc_id")
    examples.unpersist()
    terms = [np.frombuffer(t.as_buffer(), dtype=np.int32) for t in rows["terms"]]
    values = [np.frombuffer(w.as_buffer(), dtype=np.float32) for w in rows["weights"]]
    return ExampleIndex(weights, rows["doc_id"].to_pylist(), rows["toxic"].to_pylist(), terms, values)


def toxicity_scores(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """Replace column ``text`` by ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples).

    Whole texts are scored; null and empty ones too. Without labelled examples
    of both kinds, every score is the share of toxic ones, or one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compute(texts: list) -> list[pa.Array]:
        scores, evidence = zip(*shared.value.scores(texts)) if texts else ((), ())
        return [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))]

    return add_from_text(docs, text, [StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))], compute)


def drop_toxic(docs: DataFrame, index: ExampleIndex, text: str = "text", rejected: float = REJECTED) -> DataFrame:
    """``docs`` without the rows that score ``rejected`` or more, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        # A few texts at a time, so that no batch is held twice.
        parts = (texts.slice(i, BATCH).cast(pa.binary()).to_pylist() for i in range(0, len(texts), BATCH))
        return pa.array([score < rejected for part in parts for score, _ in shared.value.scores(part)], pa.bool_())

    return docs.filter(clean(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from fitting: a third of all, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that two thirds of the labels may teach."""
    docs = read_table(spark, tables_dir, "documents")
    index = fit_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = toxicity_scores(docs.select("doc_id", held_out().alias("held_out"), "text"), index)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= REJECTED).cast("int").alias("predicted"), "evidence")
