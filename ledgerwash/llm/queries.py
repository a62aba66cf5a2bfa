"""The operators applied to the tables of a dataset folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerwash.llm import (
    decontamination,
    license_scan,
    mixing,
    ngram_join,
    page_language,
    quality_classifier,
    quality_rules,
    sequence_packing,
    token_alignment,
    token_output,
    url_filter,
)
from ledgerwash.llm.tables import shared_folder
from ledgerwash.sources.tables import load


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the written token files."""
    path = shared_folder(spark, "tokens")
    token_output.write_tokens(load(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_output.read_token_index(spark, path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return ngram_join.ngram_groups(load(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much a mix of one and a half times the corpus takes of every document."""
    return mixing.mix(load(spark, folder, "documents"), weights=[5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return quality_rules.judge(load(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item of which a document holds a passage."""
    return decontamination.leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license labels, and where the phrases stand that are reported in any case."""
    found = license_scan.scan(load(spark, folder, "documents"))
    found = found.selectExpr("*", "transform(filter(detections, d -> d.firm), d -> d.first) as places")
    labels = "array_join(array_sort(array_distinct(transform(filter(detections, d -> {0}), d -> d.label))), ',')"
    return found.selectExpr(
        "doc_id", "n_words", "cast(size(places) as long) as n_base", "cast(array_min(places) as long) as first_word", "cast(array_max(places) as long) as last_word",
        f"{labels.format('d.firm')} as base_labels", f"{labels.format('d.kept')} as labels",
        "coalesce(array_max(transform(filter(detections, d -> d.kept), d -> d.priority)), 0) / 5D as score",
    )


#: Host and path prefix of each listed rule, and its verdict.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict from the list of rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(load(spark, folder, "pages"), rules)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt without the labels of a quarter of the documents."""
    held_out = "crc32(cast(doc_id as string)) % 4 = 2"
    documents, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    network = quality_classifier.fit(documents.where(f"not {held_out}"), labels.where(f"not {held_out}"))
    return quality_classifier.score(documents, network).selectExpr("doc_id", f"{held_out} as held_out", "score", "predicted")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's language."""
    return page_language.identify(load(spark, folder, "pages"), load(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 token ids."""
    pieces = sequence_packing.cut(load(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    places = sequence_packing.place(pieces)
    return pieces.selectExpr("row", "doc_id", "piece", "start", "length", "crc32(ids) as ids_crc32").join(places, "row").drop("row")


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of two tokenizers correspond in every document."""
    tokenizers = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.score(token_alignment.encode(load(spark, folder, "documents"), *tokenizers), *tokenizers)
