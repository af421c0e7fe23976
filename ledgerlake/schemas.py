"""Schemas and column limits of the statement warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

BRL_TYPE = "decimal(12,2)"
USD_TYPE = "decimal(10,2)"
RATE_TYPE = "decimal(8,4)"

# Longest text each warehouse column accepts, in characters.
TEXT_LIMITS = {
    "nome_titular": 100,
    "categoria": 100,
    "descricao": 200,
    "parcela_texto": 10,
    "arquivo_origem": 60,
}
# Digits allowed before the decimal point of each amount column.
AMOUNT_INTEGER_DIGITS = {"valor_brl": 10, "valor_usd": 8, "cotacao": 4}
# Largest installment number a smallint column holds.
SMALLINT_MAX = 32767

# The nine fields of a statement CSV record, named by their position.
STATEMENT_FIELDS = (
    "data_compra", "nome_titular", "final_cartao", "categoria", "descricao", "parcela",
    "valor_usd_raw", "cotacao_raw", "valor_brl_raw",
)
# Header labels of a statement CSV file, in the standard order, matching STATEMENT_FIELDS.
STATEMENT_HEADER = (
    "Data", "Nome no Cartão", "Final do Cartão", "Categoria", "Descrição", "Parcela",
    "USD", "Cotação", "BRL",
)

DIM_DATE = T.StructType([
    T.StructField("id_data", T.IntegerType(), False),
    T.StructField("data", T.DateType(), False),
    T.StructField("dia", T.ShortType(), False),
    T.StructField("mes", T.ShortType(), False),
    T.StructField("nome_mes", T.StringType(), False),
    T.StructField("trimestre", T.ShortType(), False),
    T.StructField("ano", T.ShortType(), False),
    T.StructField("dia_semana_num", T.ShortType(), False),
    T.StructField("dia_semana_nome", T.StringType(), False),
    T.StructField("fim_de_semana", T.BooleanType(), False),
])

DIM_HOLDER = T.StructType([
    T.StructField("id_titular", T.IntegerType(), False),
    T.StructField("nome_titular", T.StringType(), False),
    T.StructField("final_cartao", T.StringType(), False),
])

DIM_CATEGORY = T.StructType([
    T.StructField("id_categoria", T.IntegerType(), False),
    T.StructField("nome_categoria", T.StringType(), False),
])

DIM_MERCHANT = T.StructType([
    T.StructField("id_estabelecimento", T.IntegerType(), False),
    T.StructField("nome_estabelecimento", T.StringType(), False),
])

FACT = T.StructType([
    T.StructField("id_transacao", T.LongType(), False),
    T.StructField("id_data", T.IntegerType(), False),
    T.StructField("id_titular", T.IntegerType(), False),
    T.StructField("id_categoria", T.IntegerType(), False),
    T.StructField("id_estabelecimento", T.IntegerType(), False),
    T.StructField("valor_brl", T.DecimalType(12, 2), False),
    T.StructField("valor_usd", T.DecimalType(10, 2), True),
    T.StructField("cotacao", T.DecimalType(8, 4), True),
    T.StructField("parcela_texto", T.StringType(), True),
    T.StructField("num_parcela", T.ShortType(), True),
    T.StructField("total_parcelas", T.ShortType(), True),
    T.StructField("arquivo_origem", T.StringType(), True),
])

WAREHOUSE_TABLES = ("dim_data", "dim_titular", "dim_categoria", "dim_estabelecimento", "fato_transacao")

WAREHOUSE_SCHEMAS = {
    "dim_data": DIM_DATE,
    "dim_titular": DIM_HOLDER,
    "dim_categoria": DIM_CATEGORY,
    "dim_estabelecimento": DIM_MERCHANT,
    "fato_transacao": FACT,
}
