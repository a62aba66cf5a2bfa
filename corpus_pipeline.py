"""From raw documents to packed token ids: filter, remove duplicates and benchmark passages, mix sources, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerwash.llm import decontamination, mixing, ngram_join, quality_rules, token_output
from ledgerwash.llm.tables import shared_folder
from ledgerwash.sources.tables import load


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    kept = quality_rules.judge(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    first = ngram_join.ngram_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = decontamination.leaks(docs, load(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return mixing.mixed_documents(docs, mixing.mix(docs, weights=[5, 2, 1]))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids, and list what the files hold."""
    path = shared_folder(spark, "tokens")
    token_output.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_output.read_token_index(spark, path)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("source mix", mix),
    ("token ids", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
