"""From raw documents to packed training sequences, in five stages.

Each stage gets all documents that the one before kept.  ``run`` writes the result
of each as Parquet under the shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table, stored
from ledgerlake.llm.decontaminate import without_benchmark_passages
from ledgerlake.llm.packing import pack
from ledgerlake.llm.personal_data import redact
from ledgerlake.llm.queries import learn_toxicity, ranks_file
from ledgerlake.llm.simhash import keep_one_of_each_group
from ledgerlake.llm.toxicity import score_toxicity
from ledgerlake.session import ship_library


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    rows = docs.select(F.struct("*").alias("row"), "text")  # so no column of theirs is taken for a score
    return score_toxicity(rows, learn_toxicity(spark, sf_dir)).where("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ship_library(spark)
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, with personal data replaced by its kind."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    ship_library(spark)
    return pack(docs, ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
