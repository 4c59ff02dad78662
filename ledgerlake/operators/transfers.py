"""Token transfers: matching transfer events to txs, numbering and decoding them.

A tx can emit transfers when it calls a contract (type 5 or 3) or when it
created a token.  The events of its contract in the same block and tx are
its transfer events.  Each transfer is numbered by its position among all
``transfer`` events of that contract in the whole block, so ids stay stable
whatever the individual events contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import encoding as enc
from ledgerlake.functions.encoding import account_text_sql, checksummed_sql, with_base58_sql
from ledgerlake.functions.jsondecode import decode_transfer_args
from ledgerlake.operators.tokens import token_creations

EVENT_KEYS = ["contract_address", "block_no", "block_hash", "tx_hash"]

# Reference SQL over ``contract_events``: each distinct ``transfer`` event with
# its zero-based position among its contract's transfer events in the block.
TRANSFER_ORDINALS_SQL = with_base58_sql(
    "SELECT block_hash AS bin FROM contract_events UNION ALL SELECT tx_hash AS bin FROM contract_events "
    f"UNION ALL SELECT {checksummed_sql('contract_address')} AS bin FROM contract_events",
    f""", events AS (
    SELECT block_hash, tx_hash, event_idx, ANY_VALUE(contract_address) AS contract_address,
           ANY_VALUE(tx_index) AS tx_index
    FROM contract_events WHERE event_name = 'transfer' AND block_no >= 0
    GROUP BY block_hash, tx_hash, event_idx
), numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY contract_address, block_hash ORDER BY tx_index, event_idx) - 1 AS ordinal
    FROM events
)
SELECT {account_text_sql('n.contract_address')} AS contract, ob.txt AS block_hash, ot.txt AS tx_hash,
       n.event_idx, CAST(n.ordinal AS BIGINT) AS ordinal
FROM numbered n
JOIN b58_out ob ON ob.bin = n.block_hash
JOIN b58_out ot ON ot.bin = n.tx_hash""",
)

# Reference SQL over ``blocks``, ``receipts`` and ``contract_events``: the
# distinct transfer events of each eligible tx's contract in its block and tx.
TRANSFER_EVENT_JOIN_SQL = with_base58_sql(
    "SELECT tx_hash AS bin FROM contract_events",
    """, distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
), txs AS (
    SELECT hash AS block_hash, header.block_no AS block_no, UNNEST(body.txs) AS tx
    FROM distinct_blocks WHERE COALESCE(LEN(body.txs), 0) > 0
), created AS (
    SELECT DISTINCT tx_hash, block_hash, contract_address FROM receipts WHERE status = 'CREATED'
), eligible AS (
    SELECT tx.body.recipient AS contract_address, block_no, block_hash, tx.hash AS tx_hash
    FROM txs WHERE tx.body.type IN (5, 3)
    UNION
    SELECT r.contract_address, t.block_no, t.block_hash, t.tx.hash
    FROM txs t JOIN created r ON r.tx_hash = t.tx.hash AND r.block_hash = t.block_hash
    WHERE COALESCE(octet_length(t.tx.body.recipient), 0) = 0
      AND COALESCE(octet_length(t.tx.body.payload), 0) > 0
      AND contains(decode(t.tx.body.payload, 'replace'), 'balanceOf')
      AND contains(decode(t.tx.body.payload, 'replace'), 'transfer')
      AND contains(decode(t.tx.body.payload, 'replace'), 'symbol')
), events AS (
    SELECT block_hash, tx_hash, event_idx, ANY_VALUE(contract_address) AS contract_address,
           ANY_VALUE(block_no) AS block_no, ANY_VALUE(tx_index) AS tx_index, ANY_VALUE(json_args) AS json_args
    FROM contract_events WHERE event_name = 'transfer'
    GROUP BY block_hash, tx_hash, event_idx
)
SELECT o.txt AS tx_id, e.event_idx, e.tx_index, e.json_args
FROM events e
JOIN (SELECT DISTINCT * FROM eligible WHERE COALESCE(octet_length(contract_address), 0) > 0) g
  ON g.contract_address = e.contract_address AND g.block_no = e.block_no
 AND g.block_hash = e.block_hash AND g.tx_hash = e.tx_hash
JOIN b58_out o ON o.bin = e.tx_hash""",
)


def transfer_events(events: DataFrame) -> DataFrame:
    """De-duplicated events named exactly ``transfer``."""
    return events.where(F.col("event_name") == "transfer")


def with_ordinals(transfer_evts: DataFrame) -> DataFrame:
    """Zero-based position among the transfer events of one contract in one block.

    The window partition is one contract in one block, so even a contract that
    emits a large share of all events is split by block.
    """
    w = Window.partitionBy("contract_address", "block_hash").orderBy("tx_index", "event_idx")
    return transfer_evts.withColumn("ordinal", (F.row_number().over(w) - 1).cast("long"))


def eligible_txs(decoded: DataFrame, receipts: DataFrame) -> DataFrame:
    """Txs whose transfer events are indexed, keyed by the contract that emits them."""
    calls = decoded.where(F.col("type").isin(5, 3)).select(
        F.col("recipient").alias("contract_address"),
        F.col("blockno").alias("block_no"),
        "block_hash",
        "tx_hash",
        "timestamp_ns",
    )
    creations = token_creations(decoded, receipts).select(
        "contract_address", F.col("blockno").alias("block_no"), "block_hash", "tx_hash", "timestamp_ns"
    )
    return calls.unionByName(creations).where(~enc.is_blank(F.col("contract_address"))).dropDuplicates(EVENT_KEYS)


def matched_transfer_events(decoded: DataFrame, receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Transfer events of eligible txs, each with its ordinal and its block's time."""
    numbered = with_ordinals(transfer_events(events))
    return numbered.join(eligible_txs(decoded, receipts), EVENT_KEYS, "inner")


def decoded_transfers(matched: DataFrame) -> DataFrame:
    return matched.withColumn("a", decode_transfer_args(F.col("json_args")))


def transfer_rows(decoded_matched: DataFrame, name_states: DataFrame, range_width: int) -> DataFrame:
    """The token_transfer table, with raw ``tx_hash`` kept for per-tx counts."""
    from ledgerlake.operators.names import resolve_accounts

    ok = decoded_matched.where(F.col("a.reason").isNull())
    latest = ok.groupBy("tx_hash", "ordinal").agg(
        F.max_by(
            F.struct("block_no", "timestamp_ns", "contract_address", "a"),
            F.struct("block_no", "block_hash"),
        ).alias("r")
    ).select("tx_hash", "ordinal", "r.*")
    key = ["tx_hash", "block_no"]
    naming = ok.where(enc.needs_resolution(F.col("contract_address"))).select(*key, "contract_address")
    latest = resolve_accounts(latest, {"contract_address": "address"}, "block_no", key, name_states, range_width, naming)
    kind = F.col("a.kind")
    with_ids = latest.withColumn("tx_id", enc.base58(F.col("tx_hash")))
    return with_ids.select(
        "tx_hash",
        F.concat(F.col("tx_id"), F.lit("-"), F.col("ordinal").cast("string")).alias("id"),
        "tx_id",
        enc.timestamp_from_ns(F.col("timestamp_ns")).alias("ts"),
        F.col("block_no").alias("blockno"),
        "address",
        F.col("a.sender").alias("from"),
        F.col("a.receiver").alias("to"),
        F.col("a.digits").alias("amount"),
        F.when(kind == "token", F.lit(1.0).cast("float"))
        .when(kind == "amount", enc.scaled_float(F.col("a.digits")))
        .otherwise(F.lit(0.0).cast("float"))
        .alias("amount_float"),
        F.col("a.token_id").alias("token_id"),
    )


def decode_failures(decoded_matched: DataFrame) -> DataFrame:
    """Matched transfer events that give no transfer row, with the first failing rule."""
    bad = decoded_matched.where(F.col("a.reason").isNotNull())
    return bad.select(
        enc.base58(F.col("tx_hash")).alias("tx_id"),
        "event_idx",
        F.col("a.reason").alias("reason"),
    )


def transfer_counts(decoded_matched: DataFrame) -> DataFrame:
    """Rows of the token_transfer table per raw tx hash.

    Transfer ids are (tx, ordinal), so the count is the number of distinct
    ordinals of a tx's usable transfer events; it needs neither the decoded
    amounts nor the contract's resolved address.
    """
    ok = decoded_matched.where(F.col("a.reason").isNull()).select("tx_hash", "ordinal").distinct()
    return ok.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("token_transfers"))
