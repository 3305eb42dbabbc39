"""Hard negatives, repeated passages and collocations against plain versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import collocations, hard_negatives, repeated_passages


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.array(np.meshgrid(*[range(8)] * 3, indexing="ij")).reshape(3, -1).T
    keys = hard_negatives.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def plain_hard_negatives(rows, positives=5, negatives=10):
    rows = [(i, label, v) for i, label, v in rows if label is not None and v is not None and None not in v]
    out = []
    for anchor, own, a in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [s for s in scored if s[2] != own and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    """Vectors with ties, copies, nulls, a short one, and few rows of one label."""
    for name, size in (("BLOCK", 8), ("SHELF", 40), ("AISLE", 2)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(6)
    rows = [(i, int(rng.integers(0, 3)), rng.integers(-9, 10, 6).tolist()) for i in range(200)]
    rows += [(200 + i, 1, rows[0][2]) for i in range(30)] + [(300, 7, [9] * 6), (301, 7, [9, 9])]
    rows += [(310, None, [1] * 6), (320, 1, None), (330, 1, [1, None, 1, 1, 1, 1]), (340, 1, [])]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("rank", F.lit("x"))
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_hard_negatives(rows)
    assert hard_negatives.hard_negatives(df.filter("vec_id < 0"), F.lit(True)).count() == 0


def common(a: bytes, b: bytes) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc\x00\xff"])
def test_matching_statistics(letters):
    draw = random.Random(len(letters))
    texts = [bytes(draw.choices(letters, k=draw.randrange(1, 30))) for _ in range(12)]
    texts += texts[:3]
    index = repeated_passages.RunLengthIndex(texts)
    found = index.matching_statistics()
    suffixes = [(start + j, t[j:]) for start, t in zip(index.starts, texts) for j in range(len(t))]
    for place, suffix in suffixes:
        assert found[place] == max(common(suffix, other) for at, other in suffixes if at != place)


def plain_removal(texts, least):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + least] for d in data for i in range(len(d) - least + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - least + 1):
            if starts[d[i : i + least]] > 1:
                gone[i : i + least] = True
        kept = bytes(x for x, g in zip(d, gone) if not g)
        spans = int((np.diff(np.concatenate(([False], gone)).astype(int)) == 1).sum())
        out.append((len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("crowded", [1 << 20, 500])
def test_repeated_passages(spark, monkeypatch, crowded):
    """Shared passages just short of and just at the length, a text that repeats itself, copies, nulls."""
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    draw = random.Random(5)

    def words(n):
        return "".join(draw.choices("abcdefgh é", k=n))

    shared, short = words(260), words(199).encode()[:199].decode(errors="ignore")
    texts = [words(300) + shared + words(50), shared + words(90), words(10) + shared[:230] + words(300), short + "x" + words(99), short + "y" + words(99)]
    texts += [None, "", "z" * 1000, "short", "short", texts[3], words(20) + texts[0][100:520], "ab" * 150, "漢字" * 200]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit(1))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages.remove_repeated_passages(df).collect()}
    assert [found[i] for i in range(len(texts))] == plain_removal(texts, 200)
    assert repeated_passages.remove_repeated_passages(df.filter("doc_id < 0")).count() == 0


def plain_collocations(rows, least, first):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:first])]
    return sorted(out)


def test_collocations(spark, monkeypatch):
    """Invented words; few of them, so that phrases repeat and scores tie."""
    monkeypatch.setattr(collocations, "TOKENS", 500)
    monkeypatch.setattr(collocations, "PART", 200)
    monkeypatch.setattr(collocations, "COMMON", 20)
    draw = random.Random(9)
    vocabulary = ["Aa", "aa", "bÉ", "c\x1fc", "d'd", "ee ", "New York City"]
    rows = [(draw.choice(["xx", "yy", None]), " ".join(draw.choices(vocabulary, k=40)) + draw.choice([".", "\t", "\r\n", ""])) for _ in range(120)]
    rows += [("xx", None), ("zz", ""), ("yy", " ".join(draw.choices(vocabulary, k=3000)))]
    df = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("x"))
    found = collocations.collocations(df, least=30, first=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 30, 40)
    assert collocations.collocations(df.filter("false")).count() == 0
