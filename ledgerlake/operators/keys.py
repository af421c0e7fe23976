"""Surrogate keys: dense numbering in a given order, and insert-if-absent.

Numbering rows 1..n in a global order is done without pulling the data into
one partition: the rows are range-partitioned and sorted on the order, each
row gets its position inside its partition, the per-partition counts (one row
per partition) are turned into offsets, and offset + position is the number.
The tagged rows are checkpointed first, so the positions read by the count
and by the final join come from the same materialized data even when a task
has to be re-run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

_POSITION_BITS = (1 << 33) - 1


def dense_number(df: DataFrame, order: list[Column | str], id_col: str, offset: Column | int = 0) -> DataFrame:
    """Add ``id_col`` = offset + 1..n following ``order``, which must be a total order."""
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    positioned = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # Persisted first, so writing the checkpoint reads the computed rows instead of sorting again.
    tagged = positioned.checkpoint(eager=True)
    positioned.unpersist()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    # One row per partition: a bounded table, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (base + F.col("_offset") + F.col("_pos") + 1).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_offset")


def first_appearance(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Distinct ``keys`` with the smallest ``order`` tuple among their rows.

    The last order column is reduced first with a hash aggregate (a minimum of
    a number per key and leading order values); the tuple minimum, which Spark
    can only aggregate by sorting, then runs on those far fewer rows. Both
    steps combine map-side, so a key held by a third of all rows still sends
    only one partial row per task to each shuffle.
    """
    *leading, last = order
    reduced = rows.groupBy(*keys, *leading).agg(F.min(last).alias(last))
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return reduced.groupBy(*keys).agg(first)


def number_by_first_appearance(
    rows: DataFrame, keys: list[str], order: list[str], id_col: str, offset: Column | int = 0
) -> DataFrame:
    """One row per distinct key, numbered in order of each key's first row."""
    firsts = first_appearance(rows, keys, order)
    numbered = dense_number(firsts, [F.col("_first")], id_col, offset)
    return numbered.select(id_col, *keys, "_first")


def insert_if_absent(
    registry: DataFrame, candidates: DataFrame, keys: list[str], id_col: str, order: list[str]
) -> DataFrame:
    """Registry after inserting the candidate keys it lacks, keeping existing ids.

    Existing rows come back unchanged with ``novo`` false. Each missing key is
    added once with ``novo`` true, numbered from the registry's largest id + 1
    in order of the key's first candidate row. Keys compare exactly; a null
    key part never matches.
    """
    firsts = first_appearance(candidates, keys, order)
    absent = firsts.join(registry.select(*keys), keys, "left_anti")
    start = registry.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_start"))
    # The registry's largest id is a single value; read it once as a literal.
    start_value = start.first()["_start"]
    added = dense_number(absent, [F.col("_first")], id_col, offset=int(start_value))
    existing = registry.select(F.col(id_col).cast("bigint").alias(id_col), *keys).withColumn("novo", F.lit(False))
    new_rows = added.select(F.col(id_col).cast("bigint").alias(id_col), *keys).withColumn("novo", F.lit(True))
    return existing.unionByName(new_rows)
