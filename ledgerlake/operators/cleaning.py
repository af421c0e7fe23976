"""Cleaning statement lines into typed rows.

All rules are narrow column expressions, so scanning and cleaning run in a
single pipelined stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import parsing as P
from ledgerlake.functions.text import clean_text
from ledgerlake.schemas import BRL_TYPE, RATE_TYPE, USD_TYPE

_TEXT_FIELDS = (
    "data_compra", "nome_titular", "final_cartao", "categoria", "descricao", "parcela",
    "valor_usd_raw", "cotacao_raw", "valor_brl_raw",
)


def clean_columns_wide(lines: DataFrame, line_column: str = "num_linha", extra: list[str] = ()) -> DataFrame:
    """Typed columns of every line, dates not yet filtered, numbers not yet narrowed.

    Installment numbers are unbounded integers and amounts keep the parse
    precision (rounded to each column's scale), so that a validation job can
    see values that would not fit the warehouse columns. A billed amount that
    is missing, unreadable or too large to parse is null. ``extra`` columns
    are passed through unchanged.
    """
    # Strip every text field once; the parsers below read the stripped text.
    # The two projections stay separate because the stripping is not cheap to repeat.
    stripped = lines.select(
        *[clean_text(c).alias(f"_t_{c}") for c in _TEXT_FIELDS],
        F.col("arquivo_origem"),
        F.col(line_column),
        *[F.col(c) for c in extra],
    )

    def t(name: str):
        return F.col(f"_t_{name}")

    return stripped.select(
        P.parse_purchase_date(t("data_compra"), stripped=True).alias("data_compra"),
        t("nome_titular").alias("nome_titular"),
        P.normalize_card_suffix(t("final_cartao"), stripped=True).alias("final_cartao"),
        P.default_category(t("categoria"), stripped=True).alias("categoria"),
        t("descricao").alias("descricao"),
        P.installment_text(t("parcela"), stripped=True).alias("parcela_texto"),
        P.installment_number(t("parcela"), stripped=True).alias("num_parcela"),
        P.installment_total(t("parcela"), stripped=True).alias("total_parcelas"),
        F.round(P.parse_amount_exact(t("valor_usd_raw"), stripped=True), 2).alias("valor_usd"),
        F.round(P.parse_amount_exact(t("cotacao_raw"), stripped=True), 4).alias("cotacao"),
        F.round(P.parse_amount_exact(t("valor_brl_raw"), stripped=True), 2).alias("valor_brl"),
        F.col("arquivo_origem"),
        F.col(line_column),
        *[F.col(c) for c in extra],
    )


def narrow_to_warehouse_types(wide: DataFrame) -> DataFrame:
    """Cast the wide columns to the warehouse's column types.

    A missing billed amount is 0. The casts are plain casts: with ANSI mode on, a value that does not fit
    raises instead of silently turning into null. Loads validate the limits
    before they reach this point.
    """
    return wide.select(
        "data_compra", "nome_titular", "final_cartao", "categoria", "descricao", "parcela_texto",
        F.col("num_parcela").cast("smallint").alias("num_parcela"),
        F.col("total_parcelas").cast("smallint").alias("total_parcelas"),
        F.col("valor_usd").cast(USD_TYPE).alias("valor_usd"),
        F.col("cotacao").cast(RATE_TYPE).alias("cotacao"),
        F.coalesce(F.col("valor_brl"), F.lit(0)).cast(BRL_TYPE).alias("valor_brl"),
        *[c for c in wide.columns if c in ("arquivo_origem", "num_linha", "linha", "recebido_em")],
    )


def clean_statement_lines(current_lines: DataFrame) -> DataFrame:
    """Typed, trimmed statement lines; lines whose purchase date cannot be read are dropped.

    Input is the current set of landed lines (one row per file and line).
    Output keeps ``arquivo_origem`` and ``num_linha`` as the line key.
    """
    wide = clean_columns_wide(current_lines)
    return narrow_to_warehouse_types(wide.where(F.col("data_compra").isNotNull()))


def invalid_date_rows(current_lines: DataFrame) -> DataFrame:
    """Quarantine list: current lines dropped because their purchase date cannot be read."""
    return current_lines.where(P.parse_purchase_date("data_compra").isNull()).select(
        "arquivo_origem", "num_linha", "data_compra"
    )


def unreadable_amount_rows(current_lines: DataFrame) -> DataFrame:
    """Lines with a valid date whose BRL amount text is not a number (loaded as zero)."""
    return current_lines.where(
        P.parse_purchase_date("data_compra").isNotNull() & P.amount_is_unreadable("valor_brl_raw")
    ).select("arquivo_origem", "num_linha", "valor_brl_raw")


def unreadable_installment_rows(clean_lines: DataFrame) -> DataFrame:
    """Clean lines whose installment marker is neither a single payment nor ``k/n``."""
    return clean_lines.where(F.col("num_parcela").isNull()).select(
        "arquivo_origem", "num_linha", "parcela_texto"
    )


# DuckDB reference SQL (see ``modeling.reference_sql``).
CLEAN_STATEMENT_LINES_SQL = """
SELECT data_compra, nome_titular, final_cartao, categoria, descricao, parcela_texto, num_parcela, total_parcelas,
       valor_usd, cotacao, valor_brl, arquivo_origem, num_linha
FROM linhas_limpas WHERE data_compra IS NOT NULL"""

INVALID_DATE_ROWS_SQL = """
SELECT arquivo_origem, num_linha, data_texto AS data_compra FROM linhas_limpas WHERE data_compra IS NULL"""

UNREADABLE_AMOUNT_ROWS_SQL = """
SELECT arquivo_origem, num_linha, valor_brl_raw FROM linhas_limpas
WHERE data_compra IS NOT NULL AND brl NOT IN ('', '-')
  AND NOT regexp_full_match(brl_n, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"""

UNREADABLE_INSTALLMENT_ROWS_SQL = """
SELECT arquivo_origem, num_linha, parcela_texto FROM linhas_limpas
WHERE data_compra IS NOT NULL AND num_parcela IS NULL"""
