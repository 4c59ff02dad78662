"""The block table: id, time, height, tx count, wire size and reward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import encoding as enc
from ledgerlake.functions.encoding import with_base58_sql
from ledgerlake.functions.wire import block_size
from ledgerlake.sources.exports import distinct_blocks

# Reference SQL over the exported ``blocks`` table: how many distinct blocks
# hold each number of txs (a NULL body or tx list counts as 0).
TX_COUNT_DISTRIBUTION_SQL = """
WITH distinct_blocks AS (
    SELECT hash, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
)
SELECT CAST(COALESCE(LEN(body.txs), 0) AS BIGINT) AS txs, COUNT(*) AS blocks
FROM distinct_blocks
GROUP BY 1
"""

# Reference SQL over ``blocks``: distinct blocks (from = 0, no upper end) with
# base58 hash, height, time floored to microseconds and tx count.
BLOCK_RANGE_SCAN_SQL = with_base58_sql(
    "SELECT hash AS bin FROM blocks",
    """, distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
)
SELECT o.txt AS hash, b.header.block_no AS no, make_timestamp(b.header.timestamp_ns // 1000) AS ts,
       CAST(COALESCE(LEN(b.body.txs), 0) AS BIGINT) AS txs
FROM distinct_blocks b JOIN b58_out o ON o.bin = b.hash
WHERE b.header.block_no >= 0""",
)

# Reference SQL over ``blocks``: distinct blocks that carry at least one tx.
NON_EMPTY_BLOCKS_SQL = with_base58_sql(
    "SELECT hash AS bin FROM blocks",
    """, distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
)
SELECT o.txt AS id, b.header.block_no AS no, CAST(LEN(b.body.txs) AS BIGINT) AS txs
FROM distinct_blocks b JOIN b58_out o ON o.bin = b.hash
WHERE COALESCE(LEN(b.body.txs), 0) > 0""",
)

# Reference SQL over ``blocks``: the top row of the block table sorted by
# height descending, then id (offset 0).
HIGHEST_BLOCK_SQL = with_base58_sql(
    "SELECT hash AS bin FROM blocks",
    """
SELECT o.txt AS id, b.block_no AS no
FROM (SELECT DISTINCT hash, header.block_no FROM blocks) AS b(hash, block_no)
JOIN b58_out o ON o.bin = b.hash
ORDER BY b.block_no DESC, o.txt ASC
LIMIT 1 OFFSET 0""",
)


def tx_count(body_col: str = "body") -> F.Column:
    return F.coalesce(F.array_size(F.col(f"{body_col}.txs.hash")), F.lit(0)).cast("long")


def block_basics(blocks: DataFrame) -> DataFrame:
    """id, no, ts, txs of each (distinct) block, keeping the raw hash."""
    return blocks.select(
        F.col("hash").alias("block_hash"),
        enc.base58(F.col("hash")).alias("id"),
        F.col("header.block_no").alias("no"),
        enc.timestamp_from_ns(F.col("header.timestamp_ns")).alias("ts"),
        tx_count().alias("txs"),
    )


def block_sizes(blocks: DataFrame) -> DataFrame:
    sized = distinct_blocks(blocks.select("hash", block_size("hash", "header", "body").alias("size")))
    return sized.select(enc.base58(F.col("hash")).alias("id"), "size")


def block_rows(blocks: DataFrame, name_states: DataFrame, range_width: int) -> DataFrame:
    """The block table; blocks may come in several copies.

    Everything that needs the nested body (tx count, wire size) is computed
    first, so only narrow rows are shuffled to remove copies and to look up
    the reward account.  A block
    whose consensus field is set credits the fixed reward to that account,
    resolved as of the block's height.
    """
    from ledgerlake.operators.names import resolve_accounts

    base = blocks.select(
        "hash",
        F.col("header.timestamp_ns").alias("timestamp_ns"),
        F.col("header.block_no").alias("no"),
        tx_count().alias("txs"),
        block_size("hash", "header", "body").alias("size"),
        F.col("header.consensus").alias("consensus"),
    )
    # Without the columns that read whole bodies.
    naming = blocks.select("hash", F.col("header.block_no").alias("no"), F.col("header.consensus").alias("consensus"))
    df = resolve_accounts(
        distinct_blocks(base), {"consensus": "resolved_consensus"}, "no", ["hash"], name_states, range_width, naming
    )
    rewarded = ~enc.is_blank(F.col("consensus"))
    return df.select(
        enc.base58(F.col("hash")).alias("id"),
        enc.timestamp_from_ns(F.col("timestamp_ns")).alias("ts"),
        "no",
        "txs",
        "size",
        F.when(rewarded, F.col("resolved_consensus")).otherwise(F.lit("")).alias("reward_account"),
        F.when(rewarded, F.lit(enc.BLOCK_REWARD)).otherwise(F.lit("")).alias("reward_amount"),
    )
