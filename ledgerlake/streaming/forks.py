"""What forks did to transactions, from a live arrival log followed as a stream.

The stream lands a narrow log: per arrival its height, hash and the parties and
amounts of its txs, without payloads.  The file sink and its checkpoint write
each arrival once, also over restarts.  Which arrivals survive depends only on
the log, not on how it was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import encoding as enc
from ledgerlake.operators.balances import account_totals
from ledgerlake.operators.chain import DEFAULT_SEQ_BUCKET, later_minimum
from ledgerlake.streaming.index import arrival_stream


def follow_txs(spark: SparkSession, arrivals_path: str, folder: str) -> DataFrame:
    """Land all arrivals that ``folder`` doesn't hold yet, and return the whole log.

    Columns: seq, h, block_hash, txs (hash, account, recipient, amount) and
    alive: whether no later arrival is at this height or below.
    """
    tx = F.transform(
        "body.txs",
        lambda t: F.struct(t["hash"].alias("hash"), t["body"]["account"].alias("account"), t["body"]["recipient"].alias("recipient"), t["body"]["amount"].alias("amount")),
    )
    rows = arrival_stream(spark, arrivals_path).select(
        "seq", F.col("header.block_no").alias("h"), F.col("hash").alias("block_hash"), tx.alias("txs")
    )
    query = (
        rows.writeStream.format("parquet")
        .option("path", f"{folder}/log")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = spark.read.schema(rows.schema).parquet(f"{folder}/log").dropDuplicates(["seq"])
    keys = log.select("seq", "h", F.floor(F.col("seq") / F.lit(DEFAULT_SEQ_BUCKET)).alias("b"))
    alive = F.col("later_min").isNull() | (F.col("h") < F.col("later_min"))
    return log.join(later_minimum(keys).select("seq", alive.alias("alive")), "seq")


def retracted_txs(log: DataFrame) -> DataFrame:
    """Each tx of a retracted arrival: how often it was retracted, where first, and where it stands at last."""
    held = log.select("seq", "h", "block_hash", "alive", F.explode(F.array_distinct("txs.hash")).alias("tx_hash"))
    gone = ~F.col("alive")
    found = held.groupBy("tx_hash").agg(
        F.count_if(gone).alias("retractions"),
        F.min_by("h", F.when(gone, F.col("seq"))).alias("first_blockno"),
        F.min(F.when(F.col("alive"), F.struct("h", "block_hash"))).alias("final"),
    )
    return found.where("retractions > 0").select(
        enc.base58(F.col("tx_hash")).alias("id"),
        "retractions",
        "first_blockno",
        F.col("final.h").alias("final_blockno"),
        enc.base58(F.col("final.block_hash")).alias("final_block_id"),
    )


def surviving_account_totals(log: DataFrame) -> DataFrame:
    """What each account sent and received in surviving blocks; a tx in several of them counts in the lowest."""
    txs = log.where("alive").select("h", F.explode("txs").alias("tx"))
    once = txs.groupBy("tx.hash").agg(F.min_by("tx", "h").alias("tx"), F.min("h").alias("blockno"))
    movements = once.select(
        enc.encode_account(F.col("tx.account")).alias("from"),
        enc.encode_account(F.col("tx.recipient")).alias("to"),
        enc.amount_digits(F.col("tx.amount")).alias("amount"),
        "blockno",
    )
    totals = account_totals(movements, []).where("account != ''")
    return totals.select("account", "sent", "received", F.col("movements").alias("txs"), "last_blockno")
