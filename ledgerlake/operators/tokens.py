"""Token discovery: candidate deployments, confirmed creations and the token table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import encoding as enc
from ledgerlake.functions.encoding import account_text_sql, checksummed_sql, with_base58_sql
from ledgerlake.functions.jsondecode import decode_result

# Contract functions whose results describe a token.
TOKEN_FUNCTIONS = ["name", "symbol", "totalSupply", "decimals"]

# Reference SQL over ``blocks``: txs of distinct blocks with no recipient and a
# payload holding every token keyword.  The keywords are ASCII, and ASCII bytes
# never occur inside a multi-byte UTF-8 sequence, so matching the payload text
# (invalid bytes replaced) finds exactly the byte matches.
TOKEN_CANDIDATES_SQL = with_base58_sql(
    "SELECT UNNEST(body.txs).hash AS bin FROM blocks",
    """, distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
), txs AS (
    SELECT header.block_no AS blockno, UNNEST(body.txs) AS tx
    FROM distinct_blocks WHERE COALESCE(LEN(body.txs), 0) > 0
)
SELECT o.txt AS id, blockno, CAST(octet_length(tx.body.payload) AS BIGINT) AS payload_bytes
FROM txs JOIN b58_out o ON o.bin = tx.hash
WHERE COALESCE(octet_length(tx.body.recipient), 0) = 0
  AND COALESCE(octet_length(tx.body.payload), 0) > 0
  AND contains(decode(tx.body.payload, 'replace'), 'balanceOf')
  AND contains(decode(tx.body.payload, 'replace'), 'transfer')
  AND contains(decode(tx.body.payload, 'replace'), 'symbol')""",
)

# Reference SQL over ``blocks`` and ``receipts``: token candidates confirmed
# by a CREATED receipt of the same tx in the same block, with the contract.
TOKEN_CREATIONS_SQL = with_base58_sql(
    "SELECT UNNEST(body.txs).hash AS bin FROM blocks UNION ALL "
    f"SELECT {checksummed_sql('contract_address')} AS bin FROM receipts",
    f""", distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
), txs AS (
    SELECT hash AS block_hash, header.block_no AS blockno, UNNEST(body.txs) AS tx
    FROM distinct_blocks WHERE COALESCE(LEN(body.txs), 0) > 0
), candidates AS (
    SELECT block_hash, blockno, tx FROM txs
    WHERE COALESCE(octet_length(tx.body.recipient), 0) = 0
      AND COALESCE(octet_length(tx.body.payload), 0) > 0
      AND contains(decode(tx.body.payload, 'replace'), 'balanceOf')
      AND contains(decode(tx.body.payload, 'replace'), 'transfer')
      AND contains(decode(tx.body.payload, 'replace'), 'symbol')
), created AS (
    SELECT DISTINCT tx_hash, block_hash, contract_address FROM receipts WHERE status = 'CREATED'
)
SELECT o.txt AS id, c.blockno, {account_text_sql('r.contract_address')} AS contract
FROM candidates c
JOIN created r ON r.tx_hash = c.tx.hash AND r.block_hash = c.block_hash
JOIN b58_out o ON o.bin = c.tx.hash""",
)


def token_candidates(decoded: DataFrame) -> DataFrame:
    """Deployments (no recipient) whose payload holds every token keyword."""
    return decoded.where(F.col("token_candidate")).select(
        "tx_hash", "block_hash", "blockno", "timestamp_ns", "payload_bytes"
    )


def token_creations(decoded: DataFrame, receipts: DataFrame) -> DataFrame:
    """Candidates whose receipt in the same block says CREATED, with the contract address.

    The receipt is matched on tx hash and block hash, so a receipt of an
    orphaned copy of the tx cannot confirm it.
    """
    created = receipts.where(F.col("status") == "CREATED").select("tx_hash", "block_hash", "contract_address")
    return token_candidates(decoded).join(created, ["tx_hash", "block_hash"], "inner")


def decoded_contract_results(results: DataFrame) -> DataFrame:
    """contract_address, function, ok, value for each (de-duplicated) result row.

    A JSON string gives its content, a valid ``_bignum`` object its integer,
    any other valid JSON the text verbatim; invalid JSON is not ok and ''.
    """
    d = results.withColumn("_d", decode_result(F.col("result_json")))
    return d.select(
        "contract_address",
        "function",
        F.col("_d.ok").alias("ok"),
        F.when(F.col("_d.kind") == "raw", F.col("result_json"))
        .when(F.col("_d.ok"), F.col("_d.text"))
        .otherwise(F.lit(""))
        .alias("value"),
    )


def token_metadata(results: DataFrame) -> DataFrame:
    """One row per contract with the four token functions' results side by side."""
    d = decoded_contract_results(results.where(F.col("function").isin(TOKEN_FUNCTIONS)))
    aggs = []
    for fn in TOKEN_FUNCTIONS:
        aggs.append(F.max(F.when(F.col("function") == fn, F.col("ok"))).alias(f"{fn}_ok"))
        aggs.append(F.max(F.when(F.col("function") == fn, F.col("value"))).alias(f"{fn}_value"))
    return d.groupBy("contract_address").agg(*aggs)


def decimals_byte(value) -> "F.Column":
    """An optional sign and decimal digits, wrapped modulo 256; anything else 0.

    10^8 is a multiple of 256, so the last eight digits decide the remainder
    and numbers of any length are handled without overflow.
    """
    is_int = value.rlike(r"^[+-]?[0-9]+\z")
    digits = F.regexp_replace(value, r"^[+-]", "")
    low = F.right(digits, F.lit(8)).try_cast("int")
    signed = F.when(value.startswith("-"), -low).otherwise(low)
    return F.when(is_int, F.pmod(signed, F.lit(256))).otherwise(F.lit(0)).cast("smallint")


def token_rows(decoded: DataFrame, receipts: DataFrame, results: DataFrame) -> DataFrame:
    """The token table: one row per created contract, the highest creation kept."""
    creations = token_creations(decoded, receipts)
    latest = creations.groupBy("contract_address").agg(
        F.max_by(F.struct("tx_hash", "blockno"), F.struct("blockno", "tx_hash")).alias("c")
    )
    meta = token_metadata(results)
    joined = latest.join(meta, "contract_address", "left")

    def text(fn: str):
        return F.when(F.col(f"{fn}_ok"), F.col(f"{fn}_value")).otherwise(F.lit(""))

    return joined.select(
        enc.encode_account(F.col("contract_address")).alias("id"),
        enc.base58(F.col("c.tx_hash")).alias("tx_id"),
        F.col("c.blockno").alias("blockno"),
        F.when(F.col("totalSupply_ok"), F.lit("ARC1")).otherwise(F.lit("ARC2")).alias("type"),
        text("name").alias("name"),
        text("symbol").alias("symbol"),
        decimals_byte(text("decimals")).alias("decimals"),
        text("totalSupply").alias("supply"),
    )
