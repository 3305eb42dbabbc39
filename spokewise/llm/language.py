"""Language identification: word frequencies first, shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from spokewise.llm.common import Remembered, add_from_text, count_terms, letter_runs
from spokewise.sources.tables import read_table

# The model is fitted on about this many labelled documents of each language at most.
SAMPLE = 10_000
# It knows this many words at most, or so many for each language if that is more.
WORDS, OWN_WORDS = 100_000, 5_000
LONGEST = 5
UNKNOWN = "und"
ONE = np.float32(1).tobytes()


def _words(tokens: list[bytes]) -> Counter:
    found: Counter = Counter()
    for token, n in Counter(tokens).items():
        for word in letter_runs(token.decode()):
            found[word] += n
    return found


# A word between marks for its beginning and end, and all n-grams of that.
GRAMS = f"""flatten(transform(sequence(1, {LONGEST}), size -> transform(
    filter(sequence(1, length(marked)), at -> at + size - 1 <= length(marked)), at -> substring(marked, at, size))))"""


def _log_frequencies(counts: pa.Table, smoothing: float) -> dict[str, bytes]:
    """Packed log frequencies by term; the first column of ``counts`` has the terms, each other one the counts in a language."""
    terms, *by_language = counts.columns
    if not by_language:
        return {}
    n = np.stack([c.to_numpy() for c in by_language], axis=1) + smoothing / len(by_language)
    logs = np.log(n / n.sum(axis=0)).astype(np.float32)
    return {t.as_py(): row.tobytes() for t, row in zip(terms, logs)}


class LanguageModel:
    """Log frequencies of words and character n-grams in each language.

    Frequencies are kept as packed 32-bit floats, one per language, so the
    values of many words are summed at once.
    """

    def __init__(self, languages: list[str], words: pa.Table, grams: pa.Table):
        self.languages = languages
        self.words, self.grams = _log_frequencies(words, 1), _log_frequencies(grams, 5)

    def _backoff(self, gram: str) -> bytes:
        known = self.grams.get(gram)
        if known is not None:
            return known
        return self._backoff(gram[:-1]) + self._backoff(gram[1:]) if len(gram) > 1 else b""

    def word(self, word: str) -> bytes:
        """Log frequency per language; for an unseen word, the mean over its longest known n-grams."""
        found = self.words.get(word)
        if found is None:
            marked = f"<{word}>"
            size = min(LONGEST, len(marked))
            found = b"".join([self._backoff(marked[i : i + size]) for i in range(len(marked) - size + 1)])
            values = np.frombuffer(found, dtype=np.float32).reshape(-1, len(self.languages))
            found = (np.add.reduce(values) / np.float32(max(len(values), 1))).tobytes()
        return found

    def token(self, token: bytes) -> bytes:
        """Log frequencies of each of a token's words, closed by a 1."""
        return b"".join([self.word(run) + ONE for run in letter_runs(token.decode())])

    def predict(self, texts: list) -> tuple[list[str], list[float]]:
        """Most likely language of each text and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        if "tokens" not in self.__dict__:
            self.tokens = Remembered(self.token)
        names, scores = [], []
        for text in texts:
            found = b"".join(map(self.tokens.__getitem__, (text or b"").split()))
            total = np.frombuffer(found, dtype=np.float32).reshape(-1, len(self.languages) + 1).sum(axis=0, dtype=np.float64)
            if not total[-1]:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = total[:-1]
            names.append(self.languages[int(total.argmax())])
            scores.append(float(1 / np.exp(total - total.max()).sum()))
        return names, scores

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "tokens"}


def fit_language_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                       sample: int = SAMPLE, words: int = WORDS) -> LanguageModel:
    """Fit on about ``sample`` documents of each language at most, picked by a hash of their id.

    Words reach the driver by their share of their own language's words, so a
    small language keeps its words beside a large one.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    sizes = labelled.groupBy("lang").agg((F.lit(sample) / F.count("*") * (1 << 30)).alias("below"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30))
    picked = labelled.join(F.broadcast(sizes), "lang").filter(place < F.col("below"))
    counts = count_terms(picked, "text", "lang", _words).cache()
    totals = counts.groupBy("by").agg(F.sum("n").alias("total")).cache()
    most = max(words, OWN_WORDS * totals.count())
    ranked = counts.join(F.broadcast(totals), "by").orderBy(F.desc(F.col("n") / F.col("total")), "by", "term")
    kept = ranked.select("by", "term", "n").limit(most).cache()
    languages = sorted(r.by for r in kept.select("by").distinct().collect())

    def by_language(terms: DataFrame, least: int) -> pa.Table:
        """One row per term that occurs ``least`` times, with its count in each language."""
        each = [F.sum(F.when(F.col("by") == name, F.col("n")).otherwise(0)).alias(str(i)) for i, name in enumerate(languages)]
        return terms.groupBy("term").agg(F.sum("n").alias("all"), *each).filter(F.col("all") >= least).drop("all").toArrow()

    # N-grams are counted in the tasks, as there are many times more of them than words.
    grams = kept.withColumn("marked", F.concat(F.lit("<"), "term", F.lit(">"))).select("by", "n", F.explode(F.expr(GRAMS)).alias("term"))
    model = LanguageModel(languages, by_language(kept, 1), by_language(grams, 3))
    for frame in (kept, counts, totals):
        frame.unpersist()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace column ``text`` by ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are scored. Texts that are null or hold no letter get ``und``
    and 0, and so does every text if no labelled document was found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list) -> list[pa.Array]:
        names, scores = shared.value.predict(texts)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_from_text(docs, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], compute)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text has no language, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        names, _ = shared.value.predict([None if t is None else t.encode() for t in texts])
        return pd.Series([n != UNKNOWN for n in names])

    return docs.filter(known(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from fitting: a quarter of all, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that three quarters of them may teach."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
