"""Star-schema modelling: dimensions, facts and lookups against registries.

Dimension ids number each distinct natural key in order of its first line,
lines ordered by (file name, line number). Fact ids number the lines in the
same order. The date key is computed from the date, never looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import date_attributes, date_key
from ledgerlake.operators.keys import dense_number, number_by_first_appearance

# Order of lines in a load: file name (by code point), then line number.
LINE_ORDER = ["arquivo_origem", "num_linha"]

HOLDER_KEY = ["nome_titular", "final_cartao"]
CATEGORY_KEY = ["nome_categoria"]
MERCHANT_KEY = ["nome_estabelecimento"]

FACT_VALUE_COLUMNS = [
    "valor_brl", "valor_usd", "cotacao", "parcela_texto", "num_parcela", "total_parcelas",
]


def statement_facts(clean_lines: DataFrame, *extra: str) -> DataFrame:
    """Clean lines as facts carrying their natural keys (one row per line, equal rows kept).

    This is the star's fact table already joined to its dimensions: in a full
    reload every line resolves to exactly one member of each dimension, so
    reports can aggregate these rows without the id joins. ``extra`` columns are
    passed through.
    """
    return clean_lines.select(
        "arquivo_origem",
        "num_linha",
        F.col("data_compra").alias("data"),
        date_key("data_compra").alias("id_data"),
        "nome_titular",
        "final_cartao",
        F.col("categoria").alias("nome_categoria"),
        F.col("descricao").alias("nome_estabelecimento"),
        *FACT_VALUE_COLUMNS,
        *extra,
    )


def build_dim_date(facts: DataFrame) -> DataFrame:
    """One row per observed purchase date (no gaps filled), Portuguese names."""
    return facts.select("data").distinct().select(*date_attributes("data"))


def build_dim_holder(facts: DataFrame) -> DataFrame:
    """One row per distinct (holder name, card suffix), numbered by first appearance."""
    dim = number_by_first_appearance(facts, HOLDER_KEY, LINE_ORDER, "id_titular")
    return dim.select(F.col("id_titular").cast("int"), *HOLDER_KEY)


def build_dim_category(facts: DataFrame) -> DataFrame:
    """One row per distinct category, numbered by first appearance."""
    dim = number_by_first_appearance(facts, CATEGORY_KEY, LINE_ORDER, "id_categoria")
    return dim.select(F.col("id_categoria").cast("int"), *CATEGORY_KEY)


def build_dim_merchant(facts: DataFrame) -> DataFrame:
    """One row per distinct merchant name (the empty name included), numbered by first appearance."""
    dim = number_by_first_appearance(facts, MERCHANT_KEY, LINE_ORDER, "id_estabelecimento")
    return dim.select(F.col("id_estabelecimento").cast("int"), *MERCHANT_KEY)


def dimensions_from_numbered_facts(numbered_facts: DataFrame) -> dict[str, DataFrame]:
    """The card, category and merchant dimensions, numbered by each key's first fact.

    Facts already carry ``id_transacao`` in line order, so a key's first
    appearance is the smallest id among its facts: a hash aggregate on a
    bigint, combined map-side, instead of ordering by (file, line) again.
    """
    out = {}
    for name, keys, id_col in (
        ("dim_titular", HOLDER_KEY, "id_titular"),
        ("dim_categoria", CATEGORY_KEY, "id_categoria"),
        ("dim_estabelecimento", MERCHANT_KEY, "id_estabelecimento"),
    ):
        firsts = numbered_facts.groupBy(*keys).agg(F.min("id_transacao").alias("_first"))
        out[name] = (id_col, keys, firsts)
    return out


def number_dimension(firsts: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """Number a dimension's keys 1..n by their first fact id."""
    numbered = dense_number(firsts, [F.col("_first")], id_col)
    return numbered.select(F.col(id_col).cast("int"), *keys)


def number_facts(facts: DataFrame) -> DataFrame:
    """Facts with ``id_transacao`` = 1..n in (file name, line number) order."""
    return dense_number(facts, [F.col(c) for c in LINE_ORDER], "id_transacao")


def build_fact_transactions(
    numbered_facts: DataFrame, dim_holder: DataFrame, dim_category: DataFrame, dim_merchant: DataFrame
) -> DataFrame:
    """The fact table: natural keys swapped for dimension ids.

    Three equi-joins on natural keys. Join strategy is left to adaptive
    execution: a small dimension is broadcast, a large one is shuffle-joined
    with skewed keys (a merchant holding a large share of lines) split.
    """
    joined = (
        numbered_facts.join(dim_holder, HOLDER_KEY, "inner")
        .join(dim_category, CATEGORY_KEY, "inner")
        .join(dim_merchant, MERCHANT_KEY, "inner")
    )
    return joined.select(
        F.col("id_transacao").cast("bigint"),
        "id_data",
        "id_titular",
        "id_categoria",
        "id_estabelecimento",
        *FACT_VALUE_COLUMNS,
        "arquivo_origem",
    )


def _registry_ids(registry: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Smallest registry id per natural key (a key may be registered twice)."""
    return registry.groupBy(*keys).agg(F.min(id_col).alias(id_col))


def lookup_registries(
    facts: DataFrame, cards: DataFrame, categories: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Facts with the registry ids of their card, category and merchant (null when unknown)."""
    card_ids = _registry_ids(cards, HOLDER_KEY, "id_titular")
    category_ids = _registry_ids(categories, CATEGORY_KEY, "id_categoria")
    merchant_ids = _registry_ids(merchants, MERCHANT_KEY, "id_estabelecimento")
    return (
        facts.join(card_ids, HOLDER_KEY, "left")
        .join(category_ids, CATEGORY_KEY, "left")
        .join(merchant_ids, MERCHANT_KEY, "left")
    )


def resolve_facts_against_registries(
    facts: DataFrame, cards: DataFrame, categories: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Facts whose card, category and merchant are all registered, with the registry ids."""
    looked_up = lookup_registries(facts, cards, categories, merchants)
    return looked_up.where(
        F.col("id_titular").isNotNull()
        & F.col("id_categoria").isNotNull()
        & F.col("id_estabelecimento").isNotNull()
    ).select(
        "arquivo_origem", "num_linha", "id_data",
        F.col("id_titular").cast("bigint"),
        F.col("id_categoria").cast("bigint"),
        F.col("id_estabelecimento").cast("bigint"),
        "valor_brl",
    )


def unresolved_fact_rows(
    facts: DataFrame, cards: DataFrame, categories: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Facts a load against the registries would skip, with the lookups that failed."""
    looked_up = lookup_registries(facts, cards, categories, merchants)
    flagged = looked_up.select(
        "arquivo_origem",
        "num_linha",
        F.col("id_titular").isNull().alias("falta_titular"),
        F.col("id_categoria").isNull().alias("falta_categoria"),
        F.col("id_estabelecimento").isNull().alias("falta_estabelecimento"),
    )
    return flagged.where(F.col("falta_titular") | F.col("falta_categoria") | F.col("falta_estabelecimento"))


def reference_sql(body: str) -> str:
    """DuckDB SQL: ``body`` preceded by the statement-facts subqueries.

    ``body`` may read ``linhas_atuais``, ``linhas_limpas`` and ``fatos``; the
    landed tables are read under their own names. Used by tests to check the
    Spark jobs against an independent formulation.
    """
    from pathlib import Path

    from ledgerlake.functions.parsing import NUMBER_PATTERN
    from ledgerlake.functions.text import WHITESPACE_CLASS

    text = Path(__file__).with_name("statement_facts.sql").read_text(encoding="utf-8")
    chain = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    number = NUMBER_PATTERN.strip("^$")
    subqueries = chain.format(ws=WHITESPACE_CLASS, num=number)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return "WITH " + subqueries + ",\n" + stripped[5:]
    return "WITH " + subqueries + "\n" + body


# DuckDB reference SQL over ``fatos`` (see ``reference_sql``).
BUILD_DIM_DATE_SQL = """
SELECT DISTINCT CAST(strftime(data, '%Y%m%d') AS INTEGER) AS id_data, data, CAST(day(data) AS SMALLINT) AS dia,
       CAST(month(data) AS SMALLINT) AS mes,
       ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][month(data)] AS nome_mes,
       CAST((month(data) - 1) // 3 + 1 AS SMALLINT) AS trimestre, CAST(year(data) AS SMALLINT) AS ano,
       CAST(isodow(data) - 1 AS SMALLINT) AS dia_semana_num,
       ['Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado','Domingo'][isodow(data)] AS dia_semana_nome,
       isodow(data) >= 6 AS fim_de_semana
FROM fatos"""


def _first_appearance_sql(keys: str, id_col: str, names: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY f_arq, f_lin) AS INTEGER) AS {id_col}, {names}
FROM (SELECT {keys}, arg_min(arquivo_origem, (arquivo_origem, num_linha)) AS f_arq,
             arg_min(num_linha, (arquivo_origem, num_linha)) AS f_lin
      FROM fatos GROUP BY ALL)"""


BUILD_DIM_HOLDER_SQL = _first_appearance_sql("nome_titular, final_cartao", "id_titular", "nome_titular, final_cartao")
BUILD_DIM_CATEGORY_SQL = _first_appearance_sql("nome_categoria", "id_categoria", "nome_categoria")
BUILD_DIM_MERCHANT_SQL = _first_appearance_sql("nome_estabelecimento", "id_estabelecimento", "nome_estabelecimento")

LOAD_STATEMENT_WAREHOUSE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY arquivo_origem, num_linha) AS BIGINT) AS id_transacao, arquivo_origem, num_linha,
       id_data, nome_titular, final_cartao, nome_categoria, nome_estabelecimento, valor_brl, valor_usd, cotacao,
       parcela_texto, num_parcela, total_parcelas
FROM fatos"""

WAREHOUSE_FACT_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY arquivo_origem, num_linha) AS BIGINT) AS id_transacao, data, nome_mes,
       dia_semana_nome, fim_de_semana, nome_titular, final_cartao, nome_categoria, nome_estabelecimento, valor_brl,
       valor_usd, cotacao, parcela_texto, num_parcela, total_parcelas, arquivo_origem
FROM fatos JOIN ({BUILD_DIM_DATE_SQL}) USING (data)"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_data' AS tabela, count(DISTINCT data) AS total FROM fatos
UNION ALL SELECT 'dim_titular', count(*) FROM (SELECT DISTINCT nome_titular, final_cartao FROM fatos)
UNION ALL SELECT 'dim_categoria', count(DISTINCT nome_categoria) FROM fatos
UNION ALL SELECT 'dim_estabelecimento', count(DISTINCT nome_estabelecimento) FROM fatos
UNION ALL SELECT 'fato_transacao', count(*) FROM fatos"""

_REGISTRY_LOOKUP = """
SELECT f.arquivo_origem, f.num_linha, f.id_data, f.valor_brl, t.id_titular, c.id_categoria, e.id_estabelecimento
FROM fatos f
LEFT JOIN (SELECT nome_titular, final_cartao, min(id_titular) AS id_titular FROM titular_cadastro GROUP BY ALL) t
  USING (nome_titular, final_cartao)
LEFT JOIN (SELECT nome_categoria, min(id_categoria) AS id_categoria FROM categoria_cadastro GROUP BY ALL) c
  USING (nome_categoria)
LEFT JOIN (SELECT nome_estabelecimento, min(id_estabelecimento) AS id_estabelecimento FROM estabelecimento_cadastro GROUP BY ALL) e
  USING (nome_estabelecimento)"""

RESOLVE_FACTS_AGAINST_REGISTRIES_SQL = f"""
SELECT arquivo_origem, num_linha, id_data, id_titular, id_categoria, id_estabelecimento, valor_brl
FROM ({_REGISTRY_LOOKUP})
WHERE id_titular IS NOT NULL AND id_categoria IS NOT NULL AND id_estabelecimento IS NOT NULL"""

UNRESOLVED_FACT_ROWS_SQL = f"""
SELECT arquivo_origem, num_linha, id_titular IS NULL AS falta_titular, id_categoria IS NULL AS falta_categoria,
       id_estabelecimento IS NULL AS falta_estabelecimento
FROM ({_REGISTRY_LOOKUP})
WHERE id_titular IS NULL OR id_categoria IS NULL OR id_estabelecimento IS NULL"""


def _insert_if_absent_sql(registry: str, id_col: str, keys: list[str], fact_keys: list[str]) -> str:
    sel = ", ".join(f"{fk} AS {k}" for k, fk in zip(keys, fact_keys))
    on = " AND ".join(f"r.{k} = n.{k}" for k in keys)
    names = ", ".join(keys)
    return f"""
SELECT CAST({id_col} AS BIGINT) AS {id_col}, {names}, false AS novo FROM {registry}
UNION ALL
SELECT CAST((SELECT coalesce(max({id_col}), 0) FROM {registry}) + row_number() OVER (ORDER BY f_arq, f_lin) AS BIGINT),
       {names}, true
FROM (SELECT {sel}, arg_min(arquivo_origem, (arquivo_origem, num_linha)) AS f_arq,
             arg_min(num_linha, (arquivo_origem, num_linha)) AS f_lin
      FROM fatos GROUP BY ALL) n
WHERE NOT EXISTS (SELECT 1 FROM {registry} r WHERE {on})"""


INSERT_NEW_CATEGORIES_SQL = _insert_if_absent_sql("categoria_cadastro", "id_categoria", ["nome_categoria"], ["nome_categoria"])
INSERT_NEW_CARDS_SQL = _insert_if_absent_sql(
    "titular_cadastro", "id_titular", ["nome_titular", "final_cartao"], ["nome_titular", "final_cartao"]
)
INSERT_NEW_MERCHANTS_SQL = _insert_if_absent_sql(
    "estabelecimento_cadastro", "id_estabelecimento", ["nome_estabelecimento"], ["nome_estabelecimento"]
)

BUILD_FACT_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY f.arquivo_origem, f.num_linha) AS BIGINT) AS id_transacao, f.id_data,
       t.id_titular, c.id_categoria, e.id_estabelecimento, f.valor_brl, f.valor_usd, f.cotacao, f.parcela_texto,
       f.num_parcela, f.total_parcelas, f.arquivo_origem
FROM fatos f
JOIN ({BUILD_DIM_HOLDER_SQL}) t USING (nome_titular, final_cartao)
JOIN ({BUILD_DIM_CATEGORY_SQL}) c USING (nome_categoria)
JOIN ({BUILD_DIM_MERCHANT_SQL}) e USING (nome_estabelecimento)"""
