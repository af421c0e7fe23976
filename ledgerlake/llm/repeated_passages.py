"""Passages that repeat across documents, from a sparse suffix array of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import materialise
from ledgerlake.llm.words import mix, texts, window_hashes, word_hashes, word_spans

MIN_WORDS = 50  # of a passage
ANCHOR = 25  # words by which suffixes are chosen
REACH = MIN_WORDS - ANCHOR + 1  # suffixes of which the least is kept, and words that a match is extended by

_MATCH = "doc_id long, first long, end long, other long"
_WORD = np.dtype(">u4")  # big-endian, so that the order of bytes is the order of words


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours, by doubling."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def chosen_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the suffixes kept, and the hash of the words each starts with.

    A suffix stays if its hash is the least of some ``REACH`` neighbours. Equal
    passages of ``MIN_WORDS`` words hold one such neighbourhood, so both keep the
    same suffix, wherever they stand.
    """
    hashes = window_hashes(words, ANCHOR)
    if len(hashes) < REACH:
        return np.zeros(0, np.int64), hashes[:0]
    least = _sliding(hashes, REACH, np.minimum)
    padded = np.r_[np.zeros(REACH - 1, np.uint64), least, np.zeros(REACH - 1, np.uint64)]
    kept = np.flatnonzero(_sliding(padded, REACH, np.maximum) == hashes)
    return kept, hashes[kept]


def _suffix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        found = [chosen_suffixes(word_hashes(data, *word_spans(data))) for data in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(p) for p, _ in found]), pa.int64()),
             pa.array(np.concatenate([p for p, _ in found] or [[]]), pa.int64()),
             pa.array(np.concatenate([k for _, k in found] or [np.zeros(0, np.uint64)]).view(np.int64))],
            ["doc_id", "position", "key"],
        )


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words after each suffix start, and the words before it read backwards, as far as a match is extended."""
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("doc_id", "positions", "crowded"))
        for data, doc_id, positions, crowded in zip(texts(batch.column("text")), *columns, strict=True):
            words = (word_hashes(data, *word_spans(data)) >> np.uint64(32)).astype(_WORD)
            # Beyond the text stand values that differ from text to text, so that no match runs over its end.
            pad = np.random.default_rng(abs(doc_id)).integers(0, 2**32, ANCHOR + REACH, np.uint32).astype(_WORD)
            padded = np.concatenate([pad, words, pad[::-1]])
            at = np.array(positions)[:, None] + len(pad)
            after = padded[at + np.arange(ANCHOR + REACH)]
            before = padded[at - 1 - np.arange(REACH)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id] * len(at), pa.int64()), pa.array(positions, pa.int64()),
                 pa.array([x.tobytes() for x in after], pa.binary()), pa.array([x.tobytes() for x in before], pa.binary()),
                 pa.array(np.isin(positions, crowded))],
                ["doc_id", "position", "after", "before", "crowded"],
            )


def _common(words: np.ndarray) -> np.ndarray:
    """How many leading words each row shares with the next."""
    differ = words[1:] != words[:-1]
    return np.where(differ.any(1), differ.argmax(1), words.shape[1])


def neighbour_matches(doc: np.ndarray, position: np.ndarray, after: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
    """Compare sorted suffixes with their neighbours and extend the matches to both sides.

    Rows of one document in a row pass the match with another document on.
    """
    right, left = _common(after), _common(before)
    long = (right >= ANCHOR) & (right + left >= MIN_WORDS)
    group = np.r_[0, np.cumsum(~long)]
    starts = np.flatnonzero(np.r_[True, np.diff(group) > 0])
    low, high = np.minimum.reduceat(doc, starts)[group], np.maximum.reduceat(doc, starts)[group]
    right, left = np.where(long, right, 0), np.where(long, left, 0)
    end = np.maximum(np.r_[right, 0], np.r_[0, right])
    first = np.maximum(np.r_[left, 0], np.r_[0, left])
    hit = (low < high) & (end > 0)
    return {
        "doc_id": doc[hit], "first": (position - first)[hit], "end": (position + end)[hit],
        "other": np.where(low == doc, high, low)[hit],
    }


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    def words(name: str, width: int) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), _WORD).reshape(-1, width)

    return (table.column("doc_id").to_numpy(), table.column("position").to_numpy(),
            words("after", ANCHOR + REACH), words("before", REACH))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within a sorted partition, and its first and last suffix for the comparison across partitions."""
    rows = [batch for batch in batches if len(batch)]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    found = neighbour_matches(*_columns(table))
    empty = pa.nulls(len(found["doc_id"]), pa.binary())
    yield pa.RecordBatch.from_arrays([*map(pa.array, found.values()), empty, empty], [*found, "after", "before"])
    edges = table.take([0, len(table) - 1])
    yield pa.RecordBatch.from_arrays(
        [edges.column(c).combine_chunks() for c in ("doc_id", "position")] + [pa.nulls(2, pa.int64())] * 2
        + [edges.column(c).combine_chunks() for c in ("after", "before")],
        ["doc_id", "first", "end", "other", "after", "before"],
    )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of ``MIN_WORDS`` words that hold the first ``ANCHOR`` words of a suffix."""
    offsets = np.arange(1, REACH + 1)
    for batch in batches:
        doc, position, after, before = _columns(pa.Table.from_batches([batch]))
        lines = np.hstack([before[:, ::-1], after]).astype(np.uint64)
        at = np.arange(len(lines))[:, None] * lines.shape[1] + offsets
        keys = window_hashes(mix(lines.ravel()), MIN_WORDS)[at]
        first = position[:, None] - REACH + offsets
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(doc, REACH)), pa.array(np.repeat(position, REACH)), pa.array(first.ravel()),
             pa.array(keys.ravel().view(np.int64))],
            ["doc_id", "position", "first", "key"],
        )


def crowded_matches(suffixes: DataFrame) -> DataFrame:
    """Matches of suffixes whose first words stand in more than two places.

    Between two such suffixes others can be sorted that share more of the words
    on one side but no whole passage, so every window is looked up by itself.
    """
    windows = materialise(suffixes.mapInArrow(_windows, "doc_id long, position long, first long, key long"))
    shared = windows.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    found = windows.join(materialise(shared), "key").withColumn(
        "other", F.when(F.col("low") == F.col("doc_id"), F.col("high")).otherwise(F.col("low"))
    )
    # The windows of one suffix overlap in its first words.
    return found.groupBy("doc_id", "position").agg(
        F.min("first").alias("first"), (F.max("first") + MIN_WORDS).alias("end"), F.min("other").alias("other")
    ).drop("position")


def _merged(rows: DataFrame) -> DataFrame:
    """Join the overlapping matches of each document to passages."""
    matches = F.array_sort(F.collect_list(F.struct("first", "end", "other")))
    grouped = rows.groupBy("doc_id").agg(matches.alias("m"))
    empty = F.array().cast("array<struct<first:bigint,end:bigint,other:bigint>>")

    def add(seen, m):
        last = F.element_at(seen, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], m["end"]).alias("end"), last["other"].alias("other"))
        return F.when(F.size(seen) == 0, F.array(m)).when(
            m["first"] <= last["end"], F.concat(F.slice(seen, 1, F.size(seen) - 1), F.array(joined))
        ).otherwise(F.concat(seen, F.array(m)))

    return grouped.select("doc_id", F.inline(F.aggregate("m", empty, add)))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that stand word for word in another document too.

    Returns a row per passage: ``doc_id``, ``first`` and ``end`` (word positions,
    end exclusive) and ``other``, a document that has words of it too. Documents
    without such passages, null and shorter texts have no rows; rows without an
    id are left out, and rows that repeat an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    keys = materialise(docs.mapInArrow(_suffix_keys, "doc_id long, position long, key long"))
    # A suffix whose first words stand in one document only has no match to extend.
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    places = keys.join(shared.where("low < high").select("key", "n"), "key").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("position")).alias("positions"),
        F.collect_set(F.when(F.col("n") > 2, F.col("position"))).alias("crowded"),
    )
    suffixes = materialise(
        docs.join(places, "doc_id").mapInArrow(
            _suffixes, "doc_id long, position long, after binary, before binary, crowded boolean"
        )
    )
    order = ["after", "before", "doc_id", "position"]
    compared = materialise(
        suffixes.drop("crowded").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, _MATCH + ", after binary, before binary")
    )
    # Two rows per partition: the last suffix of one meets the first of the next.
    edges = compared.where("after is not null").orderBy("after", "before", "doc_id", "first").toArrow()
    matches = compared.where("after is null").select("doc_id", "first", "end", "other")
    if len(edges) > 1:
        found = neighbour_matches(*_columns(edges.rename_columns(["doc_id", "position", "end", "other", "after", "before"])))
        rows = [tuple(int(v) for v in row) for row in zip(*found.values(), strict=True)]
        matches = matches.union(docs.sparkSession.createDataFrame(rows, _MATCH))
    return _merged(matches.union(crowded_matches(suffixes.where("crowded"))))
