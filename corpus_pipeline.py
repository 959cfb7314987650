"""Preparing a document corpus for training, stage by stage.

Each stage takes all documents that the one before it kept. The first four
filter: toxic documents go, then exact copies, near copies and documents that
hold a benchmark item. The last one packs what is left into training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.llm import decontaminate, exact, neardup, packing, toxicity
from apportion.llm.corpus import read_table, stored, without
from apportion.llm.tokens import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as ordinary, after training on the labelled ones."""
    scores = toxicity.score(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))
    return without(docs, stored(scores.filter(scores.score >= toxicity.REJECTED_FROM), "toxic-documents"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, stored(exact.mark_copies(docs).filter("not kept"), "copied-documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return without(docs, stored(neardup.near_duplicate_classes(docs).filter("not kept"), "near-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, stored(leaks.select("doc_id").distinct(), "benchmark-leaks"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
