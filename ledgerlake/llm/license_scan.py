"""Licence scan: whole texts that are a known licence, found by the digest of a canonical form.

Licence files differ in case, punctuation, line breaks, spelling and the names of
copyright holders.  The canonical form takes these differences out, so that one
hash join finds the licence of a text of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that licence matching treats as the same word, and the one that is kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "labour": "labor",
    "licence": "license",
    "noncommercial": "non commercial",
    "per cent": "percent",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}


def canonical_text(text: Column) -> Column:
    """``text`` in lower case, without copyright lines, as words with one space between them."""
    form = F.lower(F.coalesce(text, F.lit("")))
    form = F.regexp_replace(form, r"(?m)^[^\p{L}\n]*(copyright[ \t]*(\(c\)|©|[0-9])|\(c\)|©|all rights reserved)[^\n]*$", "")
    form = F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))
    for spelling, kept in SPELLINGS.items():
        form = F.replace(form, F.lit(spelling), F.lit(kept))
    return form


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null if no word is left."""
    form = canonical_text(text)
    return F.when(form != "", F.sha2(form, 256))


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``documents`` with ``text_digest`` and ``license``: the name of the licence that a whole text is.

    ``known`` has ``name`` and ``text``.  If several known texts have one canonical
    form, the first name counts.  Other texts, null and empty ones get a null
    ``license``.  Every row stays, and columns named like the new ones are replaced.
    """
    names = (
        known.select(canonical_digest(F.col("text")).alias("text_digest"), "name")
        .where("text_digest is not null")
        .groupBy("text_digest")
        .agg(F.min("name").alias("license"))
    )
    rows = documents.drop("license").withColumn("text_digest", canonical_digest(F.col("text")))
    return rows.join(names, "text_digest", "left").select(*rows.columns, "license")
