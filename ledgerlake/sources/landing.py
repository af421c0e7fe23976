"""Resolving the landing area into the current statement lines.

Statement files land as rows of text. A file name can be delivered more than
once (the latest delivery wins), a row can land twice, and files that do not
follow the ``Fatura_*.csv`` naming are not statements.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import is_statement_file

# Rows that are equal in these columns are copies of one landed line.
LINE_KEY = ("arquivo_origem", "num_linha", "recebido_em")

# Lines that one task compares with each other (some 150 MB of memory), and those worth a task of their own.
LINES_PER_TASK = 160_000
LEAST_LINES = 20_000


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per statement file name with the landing time of its latest delivery.

    The aggregate is combined map-side, so a file with very many lines sends
    one partial row per task into the shuffle.
    """
    return (
        lines.where(is_statement_file("arquivo_origem"))
        .groupBy("arquivo_origem")
        .agg(F.max("recebido_em").alias("recebido_em"))
    )


def current_statement_lines(lines: DataFrame, fields: Collection[str] = ()) -> DataFrame:
    """Statement lines of the latest delivery of every ``Fatura_*.csv`` file, each once.

    Rows of earlier deliveries are ignored entirely, even line numbers the
    latest delivery lacks. Rows landed twice are the same line and appear
    once. Columns are returned unchanged, but with ``fields`` only these and
    the line key are read; the others come back null.

    Plan: the per-file maximum is a small aggregate (one row per file), kept in
    memory while the lines of the same files stream past it; adaptive execution
    splits a very large file. The de-duplication is a ``distinct`` over the
    fields asked for, see ``each_line_once``.
    """
    statement = lines.where(is_statement_file("arquivo_origem"))
    latest = latest_deliveries(lines).hint("shuffle_hash")
    current = statement.join(latest, ["arquivo_origem", "recebido_em"], "left_semi")
    return each_line_once(current.select(*lines.columns), fields, lines.count())


def each_line_once(lines: DataFrame, fields: Collection[str] = (), at_most: int | None = None) -> DataFrame:
    """Landed lines without their copies; of other columns than ``fields`` and the line key, if any are named, only nulls.

    A task has to remember all lines that it has seen, so lines are dealt by
    their key over as many tasks as it takes to give each ``LINES_PER_TASK``; few
    lines still go to all cores. ``at_most`` is a bound on their number, if one
    is known without counting.
    """
    kept = [c for c in lines.columns if not fields or c in fields or c in LINE_KEY]
    n = lines.count() if at_most is None else at_most
    cores = lines.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-n // LINES_PER_TASK), min(cores, n // LEAST_LINES))
    once = lines.select(*kept).repartition(tasks, *[c for c in LINE_KEY if c in kept]).distinct()
    left_out = [f.name for f in lines.schema if f.name not in kept]
    return once.withColumns({c: F.lit(None).cast(lines.schema[c].dataType) for c in left_out}).select(*lines.columns)


def file_delivery_audit(lines: DataFrame) -> DataFrame:
    """Per landed file name: deliveries, landing times, size of the latest delivery and repeats.

    ``linhas_repetidas`` is the number of rows beyond the distinct
    (line, landing time) pairs, i.e. rows that landed twice. ``carregado``
    tells whether the name is a statement file that a load reads.
    """
    per_line = lines.groupBy("arquivo_origem", "recebido_em", "num_linha").agg(
        F.count(F.lit(1)).alias("copias")
    )
    per_delivery = per_line.groupBy("arquivo_origem", "recebido_em").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum(F.col("copias") - 1).alias("repetidas"),
    )
    return per_delivery.groupBy("arquivo_origem").agg(
        F.count(F.lit(1)).alias("entregas"),
        F.min("recebido_em").alias("primeira_entrega"),
        F.max("recebido_em").alias("ultima_entrega"),
        F.max_by("linhas", "recebido_em").alias("linhas_ultima"),
        F.sum("repetidas").cast("bigint").alias("linhas_repetidas"),
    ).withColumn("carregado", is_statement_file("arquivo_origem"))


# DuckDB reference SQL (see ``modeling.reference_sql``).
CURRENT_STATEMENT_LINES_SQL = "SELECT * FROM linhas_atuais"

FILE_DELIVERY_AUDIT_SQL = """
SELECT arquivo_origem, count(DISTINCT recebido_em) AS entregas, min(recebido_em) AS primeira_entrega,
       max(recebido_em) AS ultima_entrega,
       count(DISTINCT num_linha) FILTER (WHERE recebido_em = ultima) AS linhas_ultima,
       count(*) - count(DISTINCT (num_linha, recebido_em)) AS linhas_repetidas,
       arquivo_origem LIKE 'Fatura\\_%.csv' ESCAPE '\\' AS carregado
FROM (SELECT *, max(recebido_em) OVER (PARTITION BY arquivo_origem) AS ultima FROM fatura_linhas)
GROUP BY arquivo_origem"""
