"""Does an export hold together: txs, their receipts and events, and links between blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import encoding as enc


def export_issues(blocks: DataFrame, receipts: DataFrame, events: DataFrame) -> DataFrame:
    """``issue, block_id, tx_id, blockno, found``; copies of rows count once, and a sound export gives none.

    * ``no_receipt``: a tx without a receipt in its block;
    * ``stray_receipt``, ``stray_event``: a receipt, or events, of a tx that the block doesn't hold;
    * ``broken_link``: a block that names none of the blocks one height lower as its parent.
    """
    narrow = blocks.select(
        F.col("hash").alias("block_hash"),
        F.col("header.block_no").alias("blockno"),
        F.col("header.prev_block_hash").alias("parent"),
        F.col("body.txs.hash").alias("txs"),
    ).dropDuplicates(["block_hash"])
    key = ["block_hash", "tx_hash"]
    txs = narrow.select("block_hash", "blockno", F.explode(F.array_distinct("txs")).alias("tx_hash"))
    with_receipt = receipts.groupBy(*key).agg(F.min("block_no").alias("blockno"))
    with_events = events.groupBy(*key).agg(F.min("block_no").alias("blockno"), F.countDistinct("event_idx").alias("found"))

    below = narrow.select((F.col("blockno") + 1).alias("blockno"), F.col("block_hash").alias("parent"))
    unlinked = narrow.join(below.select("blockno").distinct(), "blockno", "left_semi").join(below, ["blockno", "parent"], "left_anti")

    def issue(name: str, rows: DataFrame, tx_id: Column, found: Column) -> DataFrame:
        return rows.select(
            F.lit(name).alias("issue"), "block_hash", tx_id.alias("tx_hash"), "blockno", found.cast("long").alias("found")
        )

    tx, one = F.col("tx_hash"), F.lit(1)
    issues = (
        issue("no_receipt", txs.join(with_receipt, key, "left_anti"), tx, one)
        .unionByName(issue("stray_receipt", with_receipt.join(txs, key, "left_anti"), tx, one))
        .unionByName(issue("stray_event", with_events.join(txs, key, "left_anti"), tx, F.col("found")))
        .unionByName(issue("broken_link", unlinked, F.lit(b""), one))
    )
    return issues.select("issue", enc.base58(F.col("block_hash")).alias("block_id"), enc.base58(F.col("tx_hash")).alias("tx_id"), "blockno", "found")
