"""Fixed schemas of the ledger exports and of the five derived tables.

Every read goes through one of these schemas, so a file with an unexpected
layout fails at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TX_BODY = T.StructType(
    [
        T.StructField("nonce", T.LongType()),
        T.StructField("account", T.BinaryType()),
        T.StructField("recipient", T.BinaryType()),
        T.StructField("amount", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_price", T.BinaryType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("chain_id_hash", T.BinaryType()),
        T.StructField("sign", T.BinaryType()),
    ]
)

_TX = T.StructType([T.StructField("hash", T.BinaryType()), T.StructField("body", _TX_BODY)])

HEADER = T.StructType(
    [
        T.StructField("chain_id", T.BinaryType()),
        T.StructField("prev_block_hash", T.BinaryType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("timestamp_ns", T.LongType()),
        T.StructField("blocks_root_hash", T.BinaryType()),
        T.StructField("txs_root_hash", T.BinaryType()),
        T.StructField("receipts_root_hash", T.BinaryType()),
        T.StructField("confirms", T.LongType()),
        T.StructField("pub_key", T.BinaryType()),
        T.StructField("coinbase_account", T.BinaryType()),
        T.StructField("sign", T.BinaryType()),
        T.StructField("consensus", T.BinaryType()),
    ]
)

BLOCKS = T.StructType(
    [
        T.StructField("hash", T.BinaryType()),
        T.StructField("header", HEADER),
        T.StructField("body", T.StructType([T.StructField("txs", T.ArrayType(_TX))])),
    ]
)

BLOCK_ARRIVALS = T.StructType(BLOCKS.fields + [T.StructField("seq", T.LongType())])

RECEIPTS = T.StructType(
    [
        T.StructField("tx_hash", T.BinaryType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("block_hash", T.BinaryType()),
        T.StructField("status", T.StringType()),
        T.StructField("contract_address", T.BinaryType()),
    ]
)

CONTRACT_EVENTS = T.StructType(
    [
        T.StructField("contract_address", T.BinaryType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("json_args", T.StringType()),
        T.StructField("event_idx", T.IntegerType()),
        T.StructField("tx_hash", T.BinaryType()),
        T.StructField("block_hash", T.BinaryType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("tx_index", T.IntegerType()),
    ]
)

NAME_STATES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("destination", T.BinaryType()),
    ]
)

CONTRACT_RESULTS = T.StructType(
    [
        T.StructField("contract_address", T.BinaryType()),
        T.StructField("function", T.StringType()),
        T.StructField("result_json", T.StringType()),
    ]
)

INPUTS = {
    "blocks": BLOCKS,
    "block_arrivals": BLOCK_ARRIVALS,
    "fork_arrivals": BLOCK_ARRIVALS,
    "receipts": RECEIPTS,
    "contract_events": CONTRACT_EVENTS,
    "name_states": NAME_STATES,
    "contract_results": CONTRACT_RESULTS,
}

# Output tables.  Stored copies also carry the partition column `bucket`.
BLOCK_TABLE = (
    "id STRING, ts TIMESTAMP, no BIGINT, txs BIGINT, size BIGINT, "
    "reward_account STRING, reward_amount STRING"
)
TX_TABLE = (
    "id STRING, ts TIMESTAMP, blockno BIGINT, `from` STRING, `to` STRING, amount STRING, "
    "amount_float FLOAT, type STRING, category STRING, method STRING, token_transfers BIGINT"
)
NAME_TABLE = "id STRING, name STRING, address STRING, blockno BIGINT, tx STRING"
TOKEN_TRANSFER_TABLE = (
    "id STRING, tx_id STRING, ts TIMESTAMP, blockno BIGINT, address STRING, `from` STRING, "
    "`to` STRING, amount STRING, amount_float FLOAT, token_id STRING"
)
TOKEN_TABLE = (
    "id STRING, tx_id STRING, blockno BIGINT, type STRING, name STRING, symbol STRING, "
    "decimals SMALLINT, supply STRING"
)

OUTPUTS = {
    "block": BLOCK_TABLE,
    "tx": TX_TABLE,
    "name": NAME_TABLE,
    "token": TOKEN_TABLE,
    "token_transfer": TOKEN_TRANSFER_TABLE,
}

# Height column of each output table.
HEIGHT_COLUMN = {"block": "no", "tx": "blockno", "name": "blockno", "token": "blockno", "token_transfer": "blockno"}

# The order in which a load writes its tables: block last, so a block row
# only exists once everything derived from it has been stored.
WRITE_ORDER = ["tx", "name", "token", "token_transfer", "block"]
TABLES = ["block", "tx", "name", "token", "token_transfer"]
