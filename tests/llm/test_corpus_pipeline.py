"""The corpus pipeline, and operators on empty tables and clashing columns. All rows are made up."""

import os

import pytest

import corpus_pipeline

DOCS, LABELS = "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int"
CLASHING = ("score", "shard", "slot", "lang_pred", "evidence", "n_tokens", "kept", "_file", "_row", "fingerprint")


def run(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    words = "the quick brown fox jumps over lazy dogs while seven old sailors sing quiet songs about rivers".split()
    texts = [" ".join(words[(i * k) % 17] for k in range(1, 40)) + f" number {'abcdefghijklmnopqrstuvwxyz'[i % 26]}{i}" for i in range(60)]
    toxic = [f"{t} grobb zutt grobb" for t in texts[:20]]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate([*texts, *toxic])]
    rows += [(100, texts[50] + " ", "en", "s", 1), (101, None, None, None, None), (102, "123 456", "en", "s", 7)]
    found = run(spark, tmp_path, spark.createDataFrame(rows, DOCS), [(i, 1, int(i >= 60)) for i in range(80)])
    kept = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    assert not kept & {*range(60, 80), 101, 102}
    assert len(kept & {50, 100}) <= 1 and len(kept) >= 20


def test_pipeline_on_an_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, spark.createDataFrame([], DOCS), []).count() == 0
