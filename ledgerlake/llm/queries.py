"""The operators of this package applied to whole tables, with production settings.

Each function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import labelled_sample, read_table, remainder, small_or_not, stored, text_key
from ledgerlake.llm.decontaminate import find_benchmark_passages
from ledgerlake.llm.license_scan import scan_licenses
from ledgerlake.llm.license_texts import LICENSE_TEXTS
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.neighbours import nearest
from ledgerlake.llm.packing import pack
from ledgerlake.llm.personal_data import PATTERNS, detect_personal_data
from ledgerlake.llm.phrases import mine_phrases
from ledgerlake.llm.quality import fit_quality, score_quality
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.simhash import simhash_groups
from ledgerlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ledgerlake.llm.url_rules import judge_urls
from ledgerlake.session import ship_library

# Host, start of the path, and what happens to URLs that fit.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# How much the sources weigh in a mixture, in code-point order.
MIX_WEIGHTS = [3, 1, 2]
# At most about so many labelled documents are learnt from, in so many parts.
TOXICITY_ROWS, QUALITY_ROWS, PARTS = 12_000, 6_000, 6


def ranks_file() -> str:
    """The vocabulary's ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def learn_toxicity(spark: SparkSession, sf_dir: str, held_out: int = 2, folds: int = 4) -> ToxicityModel:
    """The toxicity model from all labelled folds but ``held_out``."""
    ship_library(spark)
    learnt = remainder(F.col("doc_id"), folds) != held_out
    documents, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return fit_toxicity(labelled_sample(documents, labels, "toxic", learnt, TOXICITY_ROWS, PARTS))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, by a model that never saw the held-out fold."""
    model = learn_toxicity(spark, sf_dir)
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"), "text"
    )
    return score_toxicity(rows, model).drop("text")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each document is, by a model that never saw the held-out fold."""
    ship_library(spark)
    documents, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    learnt = remainder(F.col("doc_id"), 5) != 0
    model = fit_quality(labelled_sample(documents, labels, "quality", learnt, QUALITY_ROWS, PARTS))
    rows = documents.select(
        "doc_id", F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "text"
    )
    return score_quality(rows, model).drop("text")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 ids."""
    ship_library(spark)
    return pack(read_table(spark, sf_dir, "documents"), ranks_file())


def document_licenses(documents: DataFrame) -> DataFrame:
    """The licence that each document is as a whole, if any."""
    known = documents.sparkSession.createDataFrame(list(LICENSE_TEXTS.items()), "name string, text string")
    return scan_licenses(documents, known).select("doc_id", "license", "text_digest")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    ship_library(spark)
    return simhash_groups(read_table(spark, sf_dir, "documents"), "doc_id")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which rule each page's URL falls under, and whether it is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document that repeats a benchmark item, with the item and where it stands."""
    documents, benchmark = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    found = stored(find_benchmark_passages(documents, benchmark), "overlaps")
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("key"))
    return keyed.join(small_or_not(found), "key").select("doc_id", "item_id", "first_word", "similarity")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = detect_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    joined = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = {f"n_{kind}": F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))") for kind in PATTERNS}
    return found.select(
        "doc_id",
        *[count.alias(name) for name, count in counts.items()],
        F.sha2(F.expr(joined.format("filter(spans, s -> s.kind != 'id')")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    ship_library(spark)
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that stand elsewhere too."""
    ship_library(spark)
    return remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mixture takes in which sources weigh 3, 1, 2 and so on."""
    placed, mixture = mix_sources(read_table(spark, sf_dir, "documents"), MIX_WEIGHTS)
    taken = mixture.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    used = placed.join(taken, ["source_no", "start"], "left")
    mine = F.when(F.col("size") > 0, F.col("taken"))  # an empty document starts where the next one does
    return used.select("doc_id", "size", "source_size", "target", F.coalesce(mine, F.lit(0)).cast("long").alias("taken"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of up to three words that hold together best in each language."""
    ship_library(spark)
    return mine_phrases(read_table(spark, sf_dir, "documents"))
