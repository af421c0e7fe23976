"""Pseudonyms for cardholder names, so that statement data can be shared."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pseudonym(name: Column, secret: str) -> Column:
    """64 hexadecimal digits that depend on the name and the secret only; an empty name stays empty.

    Two nested digests, each with its own key made from the secret: without it
    nobody can test whether a name belongs to a pseudonym.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    inner, outer = (F.lit(hashlib.sha256(f"{use}:{secret}".encode()).hexdigest()) for use in ("inner", "outer"))
    digest = F.sha2(F.concat(outer, F.sha2(F.concat(inner, name).cast("binary"), 256)).cast("binary"), 256)
    return F.when(name == "", name).otherwise(digest)


def pseudonymize_holder_names(clean_lines: DataFrame, secret: str) -> DataFrame:
    """Clean statement lines with a pseudonym in place of each holder name, all else unchanged."""
    return clean_lines.withColumn("nome_titular", pseudonym(F.col("nome_titular"), secret))
