"""What the plans of narrow queries read and shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerlake.plans.derive import derivation
from ledgerlake.plans.store import setting
from ledgerlake.sources.exports import read_blocks, read_export, settled_blocks


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_rows_are_grouped_once_for_each_table(spark, smallest):
    """Looking up names must not build and shuffle all rows of a table again."""
    d = derivation(spark, smallest)
    try:
        for table, wide in [("tx", "timestamp_ns"), ("token_transfer", "timestamp_ns"), ("block", "size")]:
            lines = d.table(table)._jdf.queryExecution().optimizedPlan().toString().split("\n")
            assert len([line for line in lines if " Aggregate [" in line and wide in line]) == 1, table
    finally:
        d.release()


def test_cached_rows_take_few_partitions(spark, smallest):
    """Many steps read the cached txs, each with a task for every partition."""
    d = derivation(spark, smallest)
    try:
        with setting(spark, "spark.sql.shuffle.partitions", "40"):
            assert d.decoded.count() > 0
            assert d.decoded.rdd.getNumPartitions() < 10
    finally:
        d.release()


def test_settled_blocks_are_not_shuffled(spark, smallest):
    arrivals = read_export(spark, smallest, "block_arrivals")
    last = arrivals.select("seq", F.col("header.block_no").alias("h")).orderBy(F.desc("seq")).limit(3).checkpoint()
    found = settled_blocks(arrivals, F.broadcast(last), read_blocks(spark, smallest))
    assert "hashpartitioning" not in plan(found)
    kept = {r["h"] for r in last.collect()}
    exported = read_blocks(spark, smallest).where(~F.col("header.block_no").isin(kept)).count()
    assert found.count() == last.count() + exported
