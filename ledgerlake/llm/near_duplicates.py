"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import materialise
from ledgerlake.llm.words import mix, shingle_set, texts

BINS = 128  # of the one permutation; a power of two
ROWS = 5  # bins joined to one band: 25 bands, so a pair at similarity 0.8 is missed once in 20,000
PAIRED_BUCKET = 8  # buckets up to this size compare all their members, larger ones go by stars

_PROFILE = "doc_id long, n_shingles long, set_id long, set_check long, bands array<long>"


def _probes() -> np.ndarray:
    """For every bin, the order in which it asks other bins when it is empty."""
    rng = np.random.default_rng(7)
    return np.stack([rng.permutation(BINS) for _ in range(BINS)])


def signature(shingles: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """The least hash of each bin; an empty bin borrows from the first filled bin on its own list.

    ``shingles`` is sorted and well mixed, so its leading bits name the bins in
    order and the first value of each bin is its least.
    """
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.searchsorted(bins, np.arange(BINS))
    filled = np.zeros(BINS, bool)
    filled[bins] = True
    source = probes[np.arange(BINS), filled[probes].argmax(1)]
    source[filled] = np.flatnonzero(filled)
    return shingles[first[source]]


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, n_bands = _probes(), BINS // ROWS
        seeds = mix(np.arange(1, n_bands + 1, dtype=np.uint64))
        for batch in batches:
            counts, ids, checks, bands = [], [], [], []
            for data in texts(batch.column("text")):
                shingles = shingle_set(data, size)
                counts.append(len(shingles))
                if not len(shingles):
                    ids.append(None)
                    checks.append(None)
                    bands.append(None)
                    continue
                once = mix(shingles)
                ids.append(int(once.sum(dtype=np.uint64).view(np.int64)))
                checks.append(int(mix(once).sum(dtype=np.uint64).view(np.int64)))
                rows = mix(signature(shingles, probes)[: n_bands * ROWS].reshape(n_bands, ROWS))
                key = seeds.copy()
                for r in range(ROWS):
                    key = mix(key * np.uint64(31) + rows[:, r])
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(checks, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "set_check", "bands"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = _probes()
        for batch in batches:
            sets = [shingle_set(data, size) for data in texts(batch.column("text"))]
            bins = [signature(own, probes).astype("<u4").tobytes() if len(own) else None for own in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(own) for own in sets], pa.int64()),
                 pa.array(bins, pa.binary()), pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64()))],
                ["doc_id", "n", "bins", "shingles"],
            )

    return run


def _bin_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every distinct value among the bins of a document."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("bins").to_pylist()), "<u4").astype(np.uint64).reshape(-1, BINS)
        keys = mix(values + (np.arange(1, BINS + 1, dtype=np.uint64) << np.uint64(32)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)),
             *(pa.array(np.repeat(batch.column(c).to_numpy(), BINS)) for c in ("doc_id", "component"))],
            ["key", "doc_id", "component"],
        )


def candidate_edges(members: DataFrame, centres: tuple[str, ...]) -> DataFrame:
    """Pairs of different components to compare, from bucket members (``key``, ``doc_id``, ``component``).

    A bucket of up to ``PAIRED_BUCKET`` members pairs them all. A larger one is a
    star around one or two members, so pairs grow in line with the bucket: the
    ``hub`` meets the most others over all buckets, which for copies of one text
    is the text they were made from; the ``other`` is drawn by one of eight
    orders, so that buckets with nearly the same members share it.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(sizes, "key")
    small = members.where(F.col("n") <= PAIRED_BUCKET).select("key", "doc_id", "component")
    pairs = (
        small.alias("x").join(small.alias("y"), "key").where("x.doc_id < y.doc_id and x.component != y.component")
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )
    large = members.where(F.col("n") > PAIRED_BUCKET)
    met = large.groupBy("doc_id").agg(F.least(F.sum("n"), F.lit(2**31)).alias("met"))
    # The last bits break ties between members that meet equally many.
    large = large.join(met, "doc_id").withColumn(
        "weight", F.shiftleft("met", 31) + F.xxhash64("doc_id").bitwiseAND(F.lit(2**31 - 1))
    )
    member = F.struct(F.col("doc_id").alias("id"), F.col("component").alias("of"))
    chosen = large.groupBy("key").agg(
        F.max_by(member, "weight").alias("hub"),
        F.min_by(member, F.xxhash64("doc_id", F.pmod("key", F.lit(8)))).alias("other"),
    )
    stars = large.select("key", "doc_id", "component").join(chosen, "key").select(
        "doc_id", "component", F.explode(F.array(*centres)).alias("centre")
    )
    stars = stars.where("component != centre.of").select(
        F.least("doc_id", "centre.id").alias("a"), F.greatest("doc_id", "centre.id").alias("b")
    )
    return pairs.union(stars).distinct()


def crowd_members(members: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of large buckets, whom a hub alone may leave apart, in those buckets and in finer ones.

    The finer buckets hold who is equal in a single bin. Members that have something
    in common which the crowd has not meet in a small one and are paired; what
    stays large is alike in that bin and gets a star with centres of its own.
    Members that are linked by now carry one ``component`` and are not compared again.
    """
    large = members.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > PAIRED_BUCKET).select("key")
    large = members.select("key", "doc_id").join(large, "key", "left_semi")
    labels = large.select("doc_id").distinct().join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    bins = sets.select("doc_id", "bins").join(labels, "doc_id")
    finer = bins.mapInArrow(_bin_members, "key long, doc_id long, component long")
    return materialise(finer.union(large.join(labels, "doc_id").select("key", "doc_id", "component")))


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Size, signature and whole shingle set of the documents named in ``ids``."""
    asked = docs.join(ids.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return materialise(asked.mapInArrow(_full_sets(size), "doc_id long, n long, bins binary, shingles array<long>"))


def confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The edges (``a``, ``b``) whose full shingle sets reach the similarity.

    Each edge meets the sets of its two documents once. Sizes that lie too far
    apart tell without a look at the members.
    """
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = edges.join(second, "b").join(first, "a")
    sizes = F.size("of_a"), F.size("of_b")
    both = both.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
    shared, total = F.size(F.array_intersect("of_a", "of_b")), sizes[0] + sizes[1]
    return both.where(100 * shared >= percent * (total - shared)).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """The least id reachable from every node of undirected edges (``a``, ``b``): (``node``, ``component``).

    Each round hangs every node's larger neighbours on the least one (a star),
    first over all neighbours, then over the smaller ones only, until the edges
    stay as they are. Sums per node are combined before each shuffle.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to")
    edges, before = materialise(edges.distinct()), None
    while True:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        edges = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = edges.distinct()
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        joined = edges.join(least, "node")
        edges = joined.select(F.col("to").alias("node"), F.col("least").alias("to")).where("node != to").union(
            least.select("node", F.col("least").alias("to"))
        )
        edges = materialise(edges.distinct())
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return edges.select("node", F.col("to").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    least id reachable over links) and ``kept`` (true for that document).
    Links are found by signature and confirmed on full sets: a pair at exactly 80 %
    fails to share a bucket once in 20,000, and in a crowd of alike texts a link may be
    missed that no centre and no rarer text in common shows.
    Documents with equal sets are one node, so thousands of copies cost one
    comparison. Texts that are null or have no words have no shingles, link with
    nothing and are kept; rows that repeat an id count as one document; rows
    without an id come back kept with a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = materialise(docs.mapInArrow(_profiles(size), _PROFILE))
    same_set = ["n_shingles", "set_id", "set_check"]
    nodes = profiles.where("set_id is not null and doc_id is not null").groupBy(same_set).agg(
        F.min("doc_id").alias("first_id")
    )
    bands = profiles.select("doc_id", "bands").join(nodes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = bands.select("doc_id", F.explode("bands").alias("key")).distinct()
    met = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = materialise(members.join(met, "key", "left_semi").withColumn("component", F.col("doc_id")))
    sets = full_sets(docs, members.select("doc_id"), size)

    def links(edges: DataFrame) -> DataFrame:
        return confirmed(materialise(edges), sets, percent)

    found = components(links(candidate_edges(members, ("hub",))))
    further = links(candidate_edges(crowd_members(members, found, sets), ("hub", "other")))
    found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))
    labels = nodes.join(found, nodes["first_id"] == found["node"], "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id")
    )
    result = profiles.select("doc_id", *same_set).join(labels, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
