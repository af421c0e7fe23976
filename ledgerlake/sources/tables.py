"""Reading the landed tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Columns of a landed statement line, in landing order.
LANDED_LINE_COLUMNS = (
    "data_compra", "nome_titular", "final_cartao", "categoria", "descricao", "parcela",
    "valor_usd_raw", "cotacao_raw", "valor_brl_raw", "arquivo_origem", "num_linha", "recebido_em",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed statement line (all deliveries, repeats included)."""
    return read_table(spark, folder, "fatura_linhas")


def landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Physical text lines of landed statement files."""
    return read_table(spark, folder, "fatura_texto")


def card_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "titular_cadastro")


def merchant_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "estabelecimento_cadastro")


def category_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "categoria_cadastro")


def dashboard_selections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "painel_filtros")
