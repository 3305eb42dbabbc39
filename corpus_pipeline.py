"""Training corpus from raw documents: filter, remove duplicates, pack into sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.common import stored
from spokewise.llm.exact_dedup import drop_exact_duplicates
from spokewise.llm.language import fit_language_model, keep_identified
from spokewise.llm.near_dedup import drop_near_duplicates
from spokewise.llm.packing import pack_documents
from spokewise.llm.toxicity import drop_toxic, fit_toxicity
from spokewise.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't read like those labelled toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in some language."""
    return keep_identified(docs, fit_language_model(docs))


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that differs in white space alone."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return drop_near_duplicates(docs, words=4, distance=4)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents left, with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("language", language),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each reads what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
