"""Tables that cut a long computation into parts that survive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import checkpoint_dir


def materialise(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once under the session's shared checkpoint folder and read it back.

    Later steps then read finished files: nothing before this point is computed
    twice, and a lost executor costs only the tasks it was running.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``materialise``, for tables that nothing reads after the ``with`` block: its end removes them.

    They stand in a new folder of their own, so nothing else is removed.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/passing-{uuid.uuid4().hex}"

    def write(frame: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield write
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
