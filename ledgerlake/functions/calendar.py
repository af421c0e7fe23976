"""Calendar attributes of a purchase date, with Portuguese names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import as_col

# Portuguese month names, January to December.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)
# Portuguese weekday names, Monday (0) to Sunday (6).
WEEKDAY_NAMES = (
    "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
    "Sexta-feira", "Sábado", "Domingo",
)


def _lookup(names: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def date_key(d: Column | str) -> Column:
    """yyyymmdd as an integer."""
    d = as_col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year(d: Column | str) -> Column:
    return F.year(as_col(d)).cast("smallint")


def month(d: Column | str) -> Column:
    return F.month(as_col(d)).cast("smallint")


def quarter(d: Column | str) -> Column:
    return F.quarter(as_col(d)).cast("smallint")


def weekday(d: Column | str) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(as_col(d)).cast("smallint")


def month_name(d: Column | str) -> Column:
    return _lookup(MONTH_NAMES, F.month(as_col(d)))


def month_name_of(month_number: Column | str) -> Column:
    return _lookup(MONTH_NAMES, as_col(month_number).cast("int"))


def weekday_name(d: Column | str) -> Column:
    return _lookup(WEEKDAY_NAMES, F.weekday(as_col(d)) + 1)


def weekday_name_of(weekday_number: Column | str) -> Column:
    return _lookup(WEEKDAY_NAMES, as_col(weekday_number).cast("int") + 1)


def is_weekend(d: Column | str) -> Column:
    return F.weekday(as_col(d)) >= 5


def date_attributes(d: Column | str) -> list[Column]:
    """The calendar dimension's columns for a date column, in table order."""
    d = as_col(d)
    return [
        date_key(d).alias("id_data"),
        d.alias("data"),
        F.dayofmonth(d).cast("smallint").alias("dia"),
        month(d).alias("mes"),
        month_name(d).alias("nome_mes"),
        quarter(d).alias("trimestre"),
        year(d).alias("ano"),
        weekday(d).alias("dia_semana_num"),
        weekday_name(d).alias("dia_semana_nome"),
        is_weekend(d).alias("fim_de_semana"),
    ]
