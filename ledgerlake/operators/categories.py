"""Suggesting categories for merchants that only ever appear uncategorized.

A multinomial naive Bayes over the words of merchant core names, trained and
applied with joins and aggregations: word-by-category counts come from the
labelled merchants, a merchant's score for a category sums the log
likelihoods of its words. Only categories sharing at least one word with a
merchant are scored; a merchant with no known word gets the most common
label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import UNCATEGORIZED
from ledgerlake.plans.merchants import core_merchant_name


@dataclass
class CategoryModel:
    """Word statistics of the labelled merchants."""

    word_counts: DataFrame  # (palavra, categoria, n)
    categories: DataFrame  # (categoria, log_prior, log_norm)
    fallback: str


def merchant_labels(clean_lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Most frequent real category of every merchant with one (ties by category name).

    ``weight`` names a column that says how many lines a row stands for.
    """
    counts = clean_lines.where(F.col("categoria") != UNCATEGORIZED).groupBy("descricao", "categoria").agg(
        F.sum(F.col(weight) if weight else F.lit(1)).alias("_n")
    )
    # A merchant's window holds one row per category it was seen with.
    order = Window.partitionBy("descricao").orderBy(F.col("_n").desc(), F.col("categoria"))
    return counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).select(
        F.col("descricao").alias("nome_estabelecimento"), "categoria"
    )


def uncategorized_merchants(clean_lines: DataFrame) -> DataFrame:
    """Merchant names all of whose lines are uncategorized."""
    return (
        clean_lines.groupBy("descricao")
        .agg(F.count_if(F.col("categoria") != UNCATEGORIZED).alias("_labelled"))
        .where(F.col("_labelled") == 0)
        .select(F.col("descricao").alias("nome_estabelecimento"))
    )


def merchant_words(merchants: DataFrame) -> DataFrame:
    """(nome_estabelecimento, palavra): distinct words of each merchant's core name."""
    words = F.array_distinct(F.filter(F.split(core_merchant_name("nome_estabelecimento"), " "), lambda w: F.length(w) > 0))
    return merchants.select("nome_estabelecimento", F.explode(words).alias("palavra"))


def train_category_model(labels: DataFrame) -> CategoryModel:
    """Word and category statistics from (nome_estabelecimento, categoria) labels."""
    words = merchant_words(labels.select("nome_estabelecimento").distinct()).join(labels, "nome_estabelecimento")
    word_counts = words.groupBy("palavra", "categoria").agg(F.count(F.lit(1)).alias("n"))
    # Vocabulary size and label count are two scalars.
    vocabulary = words.select("palavra").distinct().count()
    labelled = labels.count()
    per_category = labels.groupBy("categoria").agg(F.count(F.lit(1)).alias("_merchants"))
    tokens = words.groupBy("categoria").agg(F.count(F.lit(1)).alias("_tokens"))
    categories = per_category.join(tokens, "categoria", "left").select(
        "categoria",
        F.log(F.col("_merchants") / F.lit(max(labelled, 1))).alias("log_prior"),
        F.log(F.coalesce(F.col("_tokens"), F.lit(0)) + F.lit(vocabulary + 1)).alias("log_norm"),
    )
    top = per_category.orderBy(F.col("_merchants").desc(), "categoria").first()
    return CategoryModel(word_counts, categories, top["categoria"] if top else UNCATEGORIZED)


def predict_categories(model: CategoryModel, merchants: DataFrame) -> DataFrame:
    """(nome_estabelecimento, categoria_prevista) for each merchant name."""
    words = merchant_words(merchants)
    sizes = words.groupBy("nome_estabelecimento").agg(F.count(F.lit(1)).alias("_words"))
    evidence = words.join(model.word_counts, "palavra").groupBy("nome_estabelecimento", "categoria").agg(
        F.sum(F.log(F.col("n") + 1)).alias("_evidence")
    )
    scored = evidence.join(sizes, "nome_estabelecimento").join(model.categories, "categoria").select(
        "nome_estabelecimento", "categoria",
        (F.col("log_prior") + F.col("_evidence") - F.col("_words") * F.col("log_norm")).alias("_score"),
    )
    # A merchant's window holds at most one row per category.
    best = Window.partitionBy("nome_estabelecimento").orderBy(F.col("_score").desc(), F.col("categoria"))
    chosen = scored.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    return merchants.select("nome_estabelecimento").join(
        chosen.select("nome_estabelecimento", F.col("categoria").alias("categoria_prevista")),
        "nome_estabelecimento", "left",
    ).select("nome_estabelecimento", F.coalesce("categoria_prevista", F.lit(model.fallback)).alias("categoria_prevista"))


def predict_missing_category(clean_lines: DataFrame) -> DataFrame:
    """A suggested category for every merchant whose lines are all uncategorized."""
    seen = clean_lines.groupBy("descricao", "categoria").agg(F.count(F.lit(1)).alias("_lines"))
    seen = seen.persist(StorageLevel.MEMORY_AND_DISK)  # small, and every step below starts from it
    model = train_category_model(merchant_labels(seen, "_lines"))
    return predict_categories(model, uncategorized_merchants(seen)).orderBy("nome_estabelecimento")
