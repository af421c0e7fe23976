"""Prepare a corpus for training: drop poor texts and duplicates, mix the sources, encode.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame that the
runner writes as Parquet and hands to the next stage. All stages but the last
return the columns of ``documents``, whatever they are called.

Stages judge rows, not ids: rows without an id and rows that repeat one are each
judged on their own. Null texts
count as empty. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import jobs, line_quality, mixing
from ledgerlake.llm.exact_duplicates import exact_duplicates
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.storage import materialise


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows as ``document``, each with a number of its own in ``row``.

    That is the id, unless a row lacks one or two share one; then the rows are numbered and written.
    """
    document = F.struct("*").alias("document")
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if ids.where("doc_id is null or n > 1").isEmpty():
        return docs.select(F.col("doc_id").cast("long").alias("row"), document)
    return materialise(docs.select(F.monotonically_increasing_id().alias("row"), document))


def _only_kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps of rows with a ``doc_id``, their number, and a ``text``."""
    rows = _numbered(docs)
    verdicts = judge(rows.select(F.col("row").alias("doc_id"), "document.text"))
    kept = verdicts.where("kept").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; empty texts are among them."""
    field = line_quality.fit_quality_field(docs, jobs.labels(spark, folder))
    return _only_kept(docs, lambda rows: line_quality.quality_rules(rows, field))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with identical text keep the first."""
    return _only_kept(docs, exact_duplicates)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles keep the first; those without words all stay."""
    return _only_kept(docs, near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take words from every source up to its target; a document read twice comes twice, one without words never."""
    others = [f"document.`{name}`" for name in docs.columns if name != "text"]
    rows = _numbered(docs).select(
        F.col("row").alias("doc_id"), "document.source", "document.text", F.struct(*others).alias("document")
    )
    mixed = mixing.mixed_documents(rows)
    return mixed.select([F.col("text") if name == "text" else F.col(f"document.`{name}`") for name in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    return jobs.encoded_and_checked(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, one written table after the other."""
    docs = jobs.documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
