"""Text, page and embedding operators against plain versions on small made-up rows."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import exact_dedup, near_dedup, packing, sharding, toxicity, vector_dedup
from spokewise.llm.byte_bpe import PATTERN, ByteEncoder, token_digests
from spokewise.llm.components import connected_components
from spokewise.llm.language import fit_language_model, identify_languages, keep_identified
from spokewise.llm.page_text import extract_pages, main_text

LONG = " ".join(f"word{i % 701}" for i in range(9000))
# Null, empty, blank, equal but for white space, repeated rows, one very long text.
TEXTS = [None, "", " \n", "a b", "ab", "a\tb ", "ab", "one two three four five", LONG, LONG + " end", "Zażółć 漢字 😀"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, with columns named like the operators' own results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, "a b", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, shard int")


def empty(docs):
    return docs.filter("doc_id < 0")


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, k) for k in range(51, 70)] + [(80, 81), (81, 80), (90, 90)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 50 for i in range(50, 70)}, 80: 80, 81: 80}


def test_fingerprints_combine():
    data = os.urandom(50_000)
    for cut in (0, 1, 4096, 33_333):
        left, right = data[:cut], data[cut:]
        joined = exact_dedup.combine(exact_dedup.fingerprint(left), exact_dedup.fingerprint(right), len(right))
        assert joined == exact_dedup.fingerprint(data)


def test_exact_duplicates(docs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 1 and sum(r.kept for r in rows) == 6
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[0].group_size, by_id[0].keep_id) == (3, 2)
    assert (by_id[4].group_size, by_id[4].keep_id) == (5, 5)
    assert by_id[0].text_sha256 == hashlib.sha256(b"").hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 6
    assert exact_dedup.exact_duplicates(empty(docs)).count() == 0


def test_colliding_fingerprints_are_told_apart(docs, monkeypatch):
    real = exact_dedup._compute

    def same_print(texts):
        import pyarrow

        columns = real(texts)
        return [pyarrow.array([b"0"] * len(texts), pyarrow.binary()), *columns[1:]]

    monkeypatch.setattr(exact_dedup, "_compute", same_print)
    pairs = docs.filter("doc_id in (4, 6)").union(docs.filter("doc_id = 4").withColumn("text", F.lit("ba")))
    assert sorted(r.group_size for r in exact_dedup.exact_duplicates(pairs).collect()) == [1, 2, 2]


def test_shards_are_balanced_and_gapless(docs):
    rows = sharding.shard_rows(docs.select("doc_id"), "doc_id", 5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(rows) == 12 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(empty(docs).select("doc_id"), "doc_id").count() == 0


def test_a_new_shard_only_takes_ring_cells_over():
    before, after = sharding.ring(16), sharding.ring(17)
    assert set(after[before != after]) == {16}


def test_near_duplicates(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "GROUP", 2)  # so that groups are cut into chunks
    rows = near_dedup.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    component[i] = min(component[i], component[j])
    assert {r.doc_id: r.component_id for r in rows} == component
    assert sum(r.kept for r in rows) == len(set(component.values()))
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(component.values()))
    assert prints[0] == prints[1] == prints[2] == 0
    assert near_dedup.near_duplicates(empty(docs)).count() == 0


def test_linked_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8))
    x = np.vstack([base + rng.normal(scale=s, size=base.shape) for s in (0, 0, 0.05, 0.2, 0.3)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] * 8]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.arange(len(x)) % 2
    links = (unit @ unit.T >= 0.93) & (same[:, None] == same[None, :]) & ~np.eye(len(x), dtype=bool)
    found = {r.vec_id: r for r in vector_dedup.linked_vectors(df).collect()}
    assert [found[i].n_links for i in range(len(x))] == links.sum(axis=1).tolist() and links.any()
    assert all(found[i].n_links == 0 and found[i].kept for i in (*range(1000, 1006), 2000))
    assert all(found[i].component_id <= min([i, *np.flatnonzero(links[i])]) for i in range(len(x)))
    assert vector_dedup.linked_vectors(df.filter("vec_id < 0")).count() == 0


def test_packing_is_gapless_and_whole(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, file, length=64).collect()
    places, lengths = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 64
    assert set(lengths) == set(range(len(TEXTS))) and lengths[0] == lengths[1] == 1
    assert len(places) <= sum(r.length for r in rows) / 64 + 2


def test_byte_tokens_match_the_rank_rules(docs):
    import tiktoken

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(file, "rb") as f:
        own = ByteEncoder(f.read())
    known = tiktoken.Encoding("test", pat_str=PATTERN.pattern, mergeable_ranks=own.ranks, special_tokens={})
    for text in [t or "" for t in TEXTS] + ["  a  b\n \n c", " 's it's", "x" * 3000, "\n a", "a 　b"]:
        assert own.encode(text) == known.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text.encode()
    assert token_digests(docs.select("doc_id", "text"), file).filter("n_tokens = 0").count() == 2


def test_languages_of_held_out_texts(spark):
    words = {"aa": "ba be bi bo bu", "zz": "xa xe xi xo xu"}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[k].split(), 8)), k) for i in range(60) for k in words]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("ba bo!",), ("xaxexu",), ("12 !",), (None,), ("",)], "text string").withColumn("t", F.col("text"))
    found = {r.t: r.lang_pred for r in identify_languages(asked, model).collect()}
    assert found == {"ba bo!": "aa", "xaxexu": "zz", "12 !": "und", None: "und", "": "und"}
    assert keep_identified(asked, model).count() == 2


def test_a_rare_language_is_learned_beside_a_large_one(spark):
    """Invented words."""
    rows = [(i, "ba be bi bo bu " * 4, "aa") for i in range(1000)] + [(i, "xa xe xi xo xu", "zz") for i in (1000, 1001)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20, words=5)
    assert model.predict([b"xa xo", b"ba bo"])[0] == ["zz", "aa"]


def test_no_language_is_known_without_labelled_texts(spark):
    df = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert fit_language_model(df).predict([b"some words", None]) == (["und", "und"], [0.0, 0.0])


def test_unseen_words_use_their_longest_known_n_grams(spark):
    rows = [(1, "abab abab abab", "aa"), (2, "cdcd cdcd cdcd", "zz")]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {"<abab", "abab>", "ab", "<"} <= set(model.grams) and not {"<abab>", "<>", ""} & set(model.grams)
    # Each language has 3 of the 3 + 2 * 2.5 smoothed counts of "<abab", against all n-grams of its own.
    total = 3 * (6 + 5 + 4 + 3 + 2) + 2.5 * len(model.grams)
    assert np.allclose(np.frombuffer(model.grams["<abab"], np.float32), np.log([5.5 / total, 2.5 / total]), atol=1e-5)


def test_toxicity_of_held_out_texts(spark):
    """Invented insults among invented words."""
    rng = np.random.default_rng(1)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    texts = [" ".join(rng.choice(words, 40)) + (" grobb zutt" if i % 5 == 0 else "") for i in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    index = toxicity.fit_toxicity(df, labels.filter("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(df, index).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(300, 400))
    assert 0 <= index.scores([None])[0][0] < 0.7 and toxicity.drop_toxic(df, index).count() == 320
    unlabelled = toxicity.fit_toxicity(df, labels.filter("doc_id < 0"))
    assert unlabelled.scores([b"grobb"])[0][0] == 0.5


def test_copies_of_toxic_texts_without_telling_words(spark):
    """Invented words; the copied texts share none with other toxic ones."""
    rng = np.random.default_rng(2)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    texts = [" ".join(rng.choice(words, 40)) + (" grobb zutt" if i % 5 == 0 else "") for i in range(300)]
    texts[1] = " ".join(f"rare{chr(97 + i)}" for i in range(20))
    df = spark.createDataFrame([*enumerate(texts), (300, texts[1])], "doc_id long, text string")
    labels = df.select("doc_id", ((F.col("doc_id") % 5 == 0) | (F.col("doc_id") == 1)).cast("int").alias("toxic"))
    index = toxicity.fit_toxicity(df, labels.filter("doc_id < 300"))
    score, evidence = index.scores([texts[1].encode()])[0]
    assert score >= toxicity.REJECTED and evidence[0] == 1


def test_main_text_of_pages(spark):
    """Pages made up for the test."""
    page = (
        "<html><head><title>x</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>T {0}</h1>"
        "<p>One <b>b</b>old &amp; {0}<br>two<p>three  {1}</p><div>Always here</div><div class='comments'>nice</div>"
        "</article><footer>f</footer>"
    )
    rows = [(i, f"http://h/{i}", page.format(i, f"text{i} " * 9)) for i in range(12)] + [(50, "http://h/n", None), (51, None, "")]
    found = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == f"T 3 One bold & 3 two three {('text3 ' * 9).strip()}"
    assert found[50].text == found[51].text == "" and found[3].n_chars == len(found[3].text)
    assert main_text("<p>a</p><script>x</script>") == "a"


def test_marked_wrappers_keep_their_article():
    """Pages made up for the test."""
    for page in (
        "<body class='has-sidebar'><article>text</article></body>",
        "<body class='sidebar'><p>text</p></body>",
        "<div id='page' class='no-sidebar'><article>text</article></div>",
        "<div class='widget'><article>text</article></div>",
        "<article class='post comments-open'>text<div class='site-footer'>f</div><div class='comments-area'>c</div></article>",
        "<article>text</article><div class='comments'><article>a longer comment</article></div>",
    ):
        assert main_text(page) == "text"


def test_pages_with_broken_markup(spark):
    """Pages made up for the test."""
    assert main_text("<p>a<![foo]>b</p><![CDATA[c]]><p>d") == "ab d"
    assert main_text("<p>a</p><!-- never closed <p>b</p>") == "a"
    rows = [(i, f"http://h/{i}", "<article>" + "<div>x" * 3000 + f"page {i}") for i in range(4)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text.endswith(f"page {r.page_id}") for r in found) and len(found) == 4
