"""Running the DuckDB reference SQL and comparing result multisets."""

import datetime
import decimal
import os
from collections import Counter

import duckdb

from ledgerlake.operators.modeling import reference_sql

TABLES = (
    "fatura_linhas", "fatura_texto", "titular_cadastro", "estabelecimento_cadastro",
    "categoria_cadastro", "painel_filtros",
)


def duckdb_rows(folder: str, body_sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    result = con.execute(reference_sql(body_sql))
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, reference_rows, limit=5):
    a, b = as_multiset(spark_rows), as_multiset(reference_rows)
    only_spark = list((a - b).elements())[:limit]
    only_reference = list((b - a).elements())[:limit]
    return only_spark, only_reference
