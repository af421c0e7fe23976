"""Exact duplicates by sorting the corpus on its content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import materialise

PIECE_ROWS = 1_000  # copies of one text that a task sorts together
PIECE_BYTES = 16 << 20  # the same for long texts
SPLITTER = 32  # characters at the start of a text by which ranges are drawn


def _hot_texts(body: DataFrame, piece_rows: int) -> DataFrame:
    """Hashes of the texts with more copies than one task should sort, and into how many ``pieces`` to deal those."""
    size = F.greatest(F.count("*") / piece_rows, F.sum(F.octet_length("text")) / PIECE_BYTES)
    copies = body.groupBy("hash").agg(F.ceil(size).alias("pieces"), F.count("*").alias("n"))
    # Written, so that the join plans by its true size: one row for every ``piece_rows`` rows at most, or 16 MB.
    return materialise(copies.where("pieces > 1 and n > 1").select("hash", "pieces"))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Find documents with identical text; of each group one document stays.

    Splitters sampled from the starts of texts deal the rows into ranges, each
    range is sorted by whole text, and equal neighbours collapse to the document
    that stays. Only a text with more than ``piece_rows`` copies is dealt over
    several ranges; one row of each then meets the others in a second comparison.

    Returns a row per document: ``doc_id``, ``keep_id`` (the ``smallest`` or
    ``largest`` id of the group), ``group_size``, ``kept`` and ``text_sha256``.
    A null text equals an empty one. Of rows that repeat both id and text one is
    kept. A row without an id stays only in a group where no row has one.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    body = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    body = body.withColumn("hash", F.xxhash64("text"))
    body = body.join(_hot_texts(body, piece_rows), "hash", "left").select(
        "doc_id", "text", "hash", F.substring("text", 1, SPLITTER).alias("start"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(-1)).alias("piece"),
    )
    # Texts with one start are told apart by hash before they are compared, so a frequent first line is no hot range.
    equal = Window.partitionBy("start", "hash", "piece", "text")
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    rows = materialise(
        body.repartitionByRange("start", "hash", "piece").select(
            "doc_id", "text", "piece",
            F.first("doc_id").over(equal.orderBy(order)).alias("head"),
            (F.row_number().over(equal.orderBy(order)) == 1).alias("is_head"),
            F.count("*").over(equal).alias("n"),
        ).select(
            "doc_id", "piece", "head", "is_head", "n",
            F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
            F.when(F.col("is_head") & (F.col("piece") >= 0), F.col("text")).alias("dealt_text"),
        )
    )
    best = F.min("head") if keep == "smallest" else F.max("head")
    dealt = rows.where("dealt_text is not null").groupBy("dealt_text").agg(
        F.first("text_sha256").alias("text_sha256"), best.alias("best"), F.sum("n").alias("total")
    )
    # Written without the texts: a row for every text that was dealt out.
    dealt = materialise(dealt.select("text_sha256", "best", "total", F.lit(True).alias("was_dealt")))
    keep_id = F.when(F.col("was_dealt"), F.col("best")).otherwise(F.col("head"))
    return rows.join(dealt, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("total", "n").alias("group_size"),
        (F.col("is_head") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256",
    )
