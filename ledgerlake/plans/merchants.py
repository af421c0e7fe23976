"""Merchant name normalization and grouping of name variants.

Card processors print one business under several names: with or without a
processor prefix (``PAG*``, ``MP *``), with a store code (``L00000123``)
and a city after it, in varying case, spacing and punctuation. The core name
is what is left once those are removed; variants sharing a core name are
one merchant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import as_col

# Accented capitals and their plain letters, for accent-insensitive names.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"

# A processor prefix: two to four letters and a star at the start of the name.
PROCESSOR_PREFIX = r"^\s*[A-Z]{2,4}\s*\*\s*"
# A store code: L followed by digits, and everything printed after it (city, branch).
STORE_CODE_AND_REST = r"\s+L[0-9]{3,}\b.*$"


def core_merchant_name(name: Column | str) -> Column:
    """Upper-case, accent-free name without processor prefix, store code, city or punctuation.

    Letters and digits of every script count; a name without any stays as it is.
    """
    upper = F.translate(F.upper(as_col(name)), ACCENTED, PLAIN)
    no_prefix = F.regexp_replace(upper, PROCESSOR_PREFIX, "")
    no_code = F.regexp_replace(no_prefix, STORE_CODE_AND_REST, "")
    letters = F.regexp_replace(no_code, r"[^\p{L}\p{N} ]", " ")
    core = F.trim(F.regexp_replace(letters, r"\s+", " "))
    return F.when(core == "", F.trim(as_col(name))).otherwise(core)


def merchant_name_groups(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Every merchant name with its group (core name), line count and registry id.

    ``nome_grupo`` is the core name shared by the variants; ``variantes`` is
    how many distinct names the group has; ``id_estabelecimento`` is the
    smallest registry id of the exact name, when registered.
    """
    names = facts.groupBy("nome_estabelecimento").agg(F.count(F.lit(1)).alias("qtd_linhas"))
    grouped = names.withColumn("nome_grupo", core_merchant_name("nome_estabelecimento"))
    sizes = grouped.groupBy("nome_grupo").agg(
        F.count(F.lit(1)).alias("variantes"), F.sum("qtd_linhas").alias("linhas_grupo")
    )
    ids = registry.groupBy("nome_estabelecimento").agg(F.min("id_estabelecimento").alias("id_estabelecimento"))
    return (
        grouped.join(sizes, "nome_grupo")
        .join(ids, "nome_estabelecimento", "left")
        .select("nome_estabelecimento", "nome_grupo", "qtd_linhas", "variantes", "linhas_grupo", "id_estabelecimento")
        .orderBy("nome_grupo", "nome_estabelecimento")
    )
