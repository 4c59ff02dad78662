"""What several operators share: stored intermediate tables and distributed fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result has no lineage: losing an executor never recomputes the rows, so
    generated row numbers stay the same, and no later job repeats the work.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """128 bits that stand for a text in joins; null and empty texts are alike."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(whole, F.lit(1)).alias("b"))


def remainder(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, keep: Column, max_rows: int, parts: int
) -> DataFrame:
    """``(text, label)`` of at most about ``max_rows`` labelled documents, stored.

    Rows are chosen by a hash of their id, so the sample is the same in each
    run.  A document with several labels gets the largest one; null labels and
    ids are left out.  The result has at most ``parts`` partitions, whatever the
    session's settings, since each one sends a model to the driver.  The ids are broadcast: there are at most about
    ``max_rows`` of them, whatever the size of the tables.
    """
    known = (
        labels.where(keep & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    total = known.count()
    if total > max_rows:
        slots = 1 << 40
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(slots)) < int(slots * max_rows / total))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(known), "doc_id").select("text", "label")
    return stored(rows.repartition(parts, F.xxhash64("text")), "labelled").coalesce(parts)


def partial_results(
    rows: DataFrame, work: Callable[[Iterator[pd.DataFrame]], list[np.ndarray]]
) -> list[list[np.ndarray]]:
    """Run ``work`` once over each partition; the arrays that each one returned.

    Partitions without rows return nothing.  The driver gets one set of arrays
    for each partition, and their size doesn't depend on the number of rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrays = work(batches)
        if arrays:
            yield pd.DataFrame({"part": [[np.asarray(a, np.float32).tobytes() for a in arrays]]})

    found = rows.mapInPandas(run, "part array<binary>").collect()
    return [[np.frombuffer(a, np.float32) for a in row.part] for row in found]


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def with_scores(
    documents: DataFrame, scores: Callable[[pd.Series], np.ndarray], threshold: float
) -> DataFrame:
    """``documents`` with ``score``, from whole texts, and ``predicted``: 1 from ``threshold`` on."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scores(texts), dtype="float64")

    scored = documents.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def small_or_not(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """``df``, a stored table of short rows, marked for broadcast if it has at most ``most_rows``.

    A larger table is joined by shuffling, with the same result.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
