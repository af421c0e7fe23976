"""One function per corpus job: ``job(spark, folder) -> DataFrame`` over a folder of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has
``doc_id``, ``quality`` and ``toxic`` for some of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import (
    byte_encoding,
    exact_duplicates,
    language,
    line_quality,
    mixing,
    near_duplicates,
    near_passages,
    piece_encoding,
    repeated_passages,
    secret_scan,
    token_alignment,
    toxicity,
)
from ledgerlake.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = documents(spark, folder)
    return line_quality.quality_rules(docs, line_quality.fit_quality_field(docs, labels(spark, folder)))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand word for word in several documents."""
    return repeated_passages.repeated_passages(documents(spark, folder))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture by source weights takes."""
    return mixing.mixture_report(documents(spark, folder))


def find_near_duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents have in nearly the same words."""
    return near_passages.near_duplicate_passages(documents(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw a third of them."""
    return language.held_out_languages(documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, from a model that never saw the labels of a fifth of them."""
    return toxicity.held_out_toxicity(documents(spark, folder), labels(spark, folder))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    return secret_scan.secret_report(documents(spark, folder))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text; the one with the largest id stays."""
    return exact_duplicates.exact_duplicates(documents(spark, folder), keep="largest")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return encoded_and_checked(documents(spark, folder))


def encoded_and_checked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``: true if the ids decode to the text (a null one: to none)."""
    pieces = piece_encoding.Pieces.load()
    tokens = piece_encoding.encode_pieces(docs.select("doc_id", "text"), pieces)
    return piece_encoding.with_round_trip(tokens, pieces)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, folder), size=4, percent=80)


def encode_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's byte-level token ids and of what they decode to."""
    return byte_encoding.encoding_digests(documents(spark, folder), byte_encoding.read_ranks())


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document line up."""
    return token_alignment.alignment_report(documents(spark, folder), token_alignment.Vocabularies.load())
