"""Mixing sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import materialise
from ledgerlake.llm.words import texts, word_spans

MAX_REPEATS = 3  # times that a source is read at most
SHARD_BLOCKS = 4096  # blocks of an output shard, as long as there are no more than MAX_SHARDS
MAX_SHARDS = 10_000
BUCKET_DOCUMENTS = 10_000  # documents numbered together within a source


def targets(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Words to take from every source: shares of all words by weight, at most ``MAX_REPEATS`` times its size.

    What a source cannot give is shared again by weight among the others.
    """
    left, result, free = float(sum(sizes.values())), {}, dict(sizes)
    while free:
        whole = sum(weights[s] for s in free)
        full = [s for s in free if left * weights[s] / whole > MAX_REPEATS * free[s]]
        if not full:
            return result | {s: left * weights[s] / whole for s in free}
        for s in full:
            result[s] = float(MAX_REPEATS * free.pop(s))
        left = sum(sizes.values()) - sum(result.values())
    return result


def cyclic_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3 and again from 1, in code point order of the sources, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(1 + i % 3) for i, s in enumerate(ordered)}


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 at ``index``: a Feistel network, walked until it lands below ``n``."""
    half = max(1, (max(2, n) - 1).bit_length() + 1 >> 1)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 2**63, 4, np.uint64)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed >> np.uint64(40)) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.array([len(word_spans(data)[0]) for data in texts(batch.column("text"))], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("source"), counts], ["doc_id", "source", "size"]
        )


def _slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks behind each shard's slots of each source."""
    for frame in frames:
        for row in frame.itertuples(index=False):
            slot = np.arange(row.first, row.first + row.n)
            taken_before = slot // row.blocks
            block = np.empty(len(slot), np.int64)
            for pass_ in np.unique(taken_before):
                of = taken_before == pass_
                block[of] = permuted(slot[of] % row.blocks, row.blocks, row.seed + int(pass_))
            yield pd.DataFrame({"shard": row.shard, "source_no": row.source_no, "pass_no": taken_before, "block": block})


def mixture(docs: DataFrame, block_words: int = 64, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Deal the words of all documents into a mixture in which every source has its target share.

    Each source's documents, in hash order, form one stream of words cut into
    equal blocks of up to ``block_words``. Every output shard draws how many of its blocks
    come from each source: multinomial counts, conditional on all shards together
    meeting the targets. A source's slots run through pseudorandom permutations
    of its blocks, one per pass, so a block comes again only after all others.

    Returns two DataFrames. ``documents`` has a row per document: ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, ``target``, ``source_no``. ``pieces`` has a row
    per part of a document in a taken block: ``doc_id``, ``shard``, ``pass_no``,
    ``first`` and ``end`` (word positions). Null texts have no words and are never
    taken; a null source is a source; rows that repeat an id are one document.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    sizes = materialise(rows.mapInArrow(_sizes, "doc_id long, source string, size long"))
    # A mixture names its sources, so their table is small.
    totals = {s: (n, size) for s, n, size in sizes.groupBy("source").agg(F.count("*"), F.sum("size")).collect()}
    by_source = {s: size for s, (_, size) in totals.items()}
    wanted = targets(by_source, cyclic_weights(list(by_source)))
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    # A source's blocks are as long as each other, so that as many as its target takes have about that many words.
    widths = [-(-by_source[s] // max(1, -(-by_source[s] // block_words))) for s in order]
    blocks = np.array([-(-by_source[s] // max(1, width)) for s, width in zip(order, widths, strict=True)], np.int64)
    take = np.array([max(round(wanted[s] * n / max(1, by_source[s])), int(wanted[s] > 0)) for s, n in zip(order, blocks.tolist(), strict=True)], np.int64)
    take = np.minimum(take, MAX_REPEATS * blocks)

    table = spark.createDataFrame(
        [(s, i, by_source[s], wanted[s], max(1, totals[s][0] // BUCKET_DOCUMENTS), widths[i]) for i, s in enumerate(order)],
        "source string, source_no int, source_size long, target double, buckets int, width long",
    )
    same = sizes["source"].eqNullSafe(table["source"])
    documents = sizes.join(F.broadcast(table), same).drop(table["source"])

    draws, rng, left = [], np.random.default_rng(seed), take.copy()
    shards = int(min(MAX_SHARDS, max(1, -(-take.sum() // SHARD_BLOCKS))))
    for shard in range(shards):
        drawn = rng.multivariate_hypergeometric(left, left.sum() // (shards - shard), method="marginals")
        for i in np.flatnonzero(drawn):
            draws.append((shard, int(i), int(take[i] - left[i]), int(drawn[i]), int(blocks[i]), seed * 1_000_003 + int(i) * 101))
        left -= drawn
    drawn = spark.createDataFrame(draws, "shard int, source_no int, first long, n long, blocks long, seed long")
    slots = drawn.repartition(min(shards, 4 * spark.sparkContext.defaultParallelism), "shard").mapInPandas(
        _slots, "shard int, source_no int, pass_no int, block long"
    )

    # Positions in a source's stream: whole buckets before, then documents before in the bucket.
    placed = documents.where("size > 0").withColumn("place", F.xxhash64("doc_id"))
    placed = placed.withColumn("bucket", F.pmod("place", F.col("buckets")))
    buckets = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("source_no", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_no", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(buckets, ["source_no", "bucket"]).withColumn("offset", F.col("offset") + F.col("base"))
    width = F.col("width")
    parts = placed.select(
        "doc_id", "source_no", "size", "offset", "width",
        F.explode(F.sequence(F.floor(F.col("offset") / width), F.floor((F.col("offset") + F.col("size") - 1) / width))).alias("block"),
    ).select(
        "doc_id", "source_no", "block",
        F.greatest(F.col("block") * width - F.col("offset"), F.lit(0)).alias("first"),
        F.least((F.col("block") + 1) * width - F.col("offset"), F.col("size")).alias("end"),
    )
    # Both sides hold a row for every block, far more than the few rows of ``drawn`` let the planner expect:
    # they must meet in a shuffle, not in a copy of one side that passes through the driver.
    pieces = slots.hint("merge").join(parts, ["source_no", "block"]).select("doc_id", "shard", "pass_no", "first", "end")
    return documents.select("doc_id", "source", "size", "source_size", "target"), pieces


def mixture_report(docs: DataFrame, block_words: int = 64) -> DataFrame:
    """A row per document: its size, its source's size and target, and the words the mixture takes from it."""
    documents, pieces = mixture(docs, block_words)
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("end") - F.col("first")).alias("words"))
    taken = taken.withColumnRenamed("doc_id", "of")
    return documents.join(taken, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken")
    )


def _cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in frames:
        cut = []
        for data, firsts, ends in zip(
            texts(batch.column("text")), batch.column("firsts").to_pylist(), batch.column("ends").to_pylist(), strict=True
        ):
            starts, _ = word_spans(data)
            edges = np.append(starts, len(data))
            edges[0] = 0  # what stands before the first word goes with it
            parts, ranges = [], sorted(zip(firsts, ends, strict=True))
            begin, end = ranges[0]
            for first, last in ranges[1:]:
                if first > end:
                    parts.append(data[edges[begin] : edges[end]].tobytes())
                    begin = first
                end = last
            parts.append(data[edges[begin] : edges[end]].tobytes())
            cut.append(b"".join(parts).decode())
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, "text", pa.array(cut, pa.string()))
        yield batch.select([n for n in batch.schema.names if n not in ("firsts", "ends")])


def mixed_documents(docs: DataFrame, block_words: int = 64) -> DataFrame:
    """The mixture as documents: the columns of ``docs``, a row per document and pass that takes words from it.

    ``text`` is what that pass takes, in its own order and with its white space;
    a document taken whole comes back unchanged, one taken twice comes twice.
    """
    _, pieces = mixture(docs, block_words)
    ranges = pieces.groupBy("doc_id", "pass_no").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends")
    )
    ranges = ranges.select(F.col("doc_id").alias("_of"), "firsts", "ends")
    docs = docs.withColumn("text", F.col("text").cast("string"))
    rows = docs.join(ranges, F.col("doc_id").eqNullSafe(F.col("_of"))).drop("_of")
    return rows.mapInArrow(_cut, docs.schema)
