"""Transactions: flattening, call decoding, classification and the tx table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import encoding as enc
from ledgerlake.functions.encoding import DECIMAL_SQL_CTE, with_base58_sql
from ledgerlake.functions.jsondecode import decode_call

# Reference SQL over ``blocks``: each tx's amount as exact digits and as a
# float sort key (the value over 10^18, rounded once).
TX_AMOUNTS_SQL = with_base58_sql(
    "SELECT hash AS bin FROM blocks",
    """, dec_in AS (
    SELECT UNNEST(body.txs).body.amount AS bin FROM blocks
),""" + DECIMAL_SQL_CTE + """, distinct_blocks AS (
    SELECT hash, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
), txs AS (
    SELECT hash AS block_hash, UNNEST(body.txs) AS tx, UNNEST(range(0, LEN(body.txs))) AS tx_index
    FROM distinct_blocks WHERE COALESCE(LEN(body.txs), 0) > 0
), amounts AS (
    SELECT t.block_hash, t.tx_index, COALESCE(d.txt, '0') AS amount
    FROM txs t LEFT JOIN dec_out d ON d.bin = t.tx.body.amount AND octet_length(t.tx.body.amount) > 0
)
SELECT o.txt AS block_id, CAST(a.tx_index AS INTEGER) AS tx_index, a.amount, CAST(a.amount || 'e-18' AS FLOAT) AS amount_float
FROM amounts a JOIN b58_out o ON o.bin = a.block_hash""",
)

# Reference SQL over ``blocks``: one row per tx of each distinct block, with
# its zero-based position, the block's height and time, and base58 ids.
TX_FLATTEN_SQL = with_base58_sql(
    "SELECT hash AS bin FROM blocks UNION ALL SELECT UNNEST(body.txs).hash AS bin FROM blocks",
    """, distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
), txs AS (
    SELECT hash AS block_hash, header, UNNEST(body.txs) AS tx, UNNEST(range(0, LEN(body.txs))) AS tx_index
    FROM distinct_blocks
    WHERE COALESCE(LEN(body.txs), 0) > 0
)
SELECT ot.txt AS id, ob.txt AS block_id, t.header.block_no AS blockno,
       make_timestamp(t.header.timestamp_ns // 1000) AS ts, CAST(t.tx_index AS INTEGER) AS tx_index, t.tx.body.type AS type
FROM txs t
JOIN b58_out ot ON ot.bin = t.tx.hash
JOIN b58_out ob ON ob.bin = t.block_hash""",
)

# Longest stored method, in UTF-8 bytes.
MAX_METHOD_BYTES = 50

ENTERPRISE = b"chain.enterprise"
NAME_SERVICE = b"chain.name"
SYSTEM = b"chain.system"


# Columns of a flattened tx: the path within the block's tx and the type.
TX_FIELDS = {
    "tx_hash": ("hash", "binary"),
    "type": ("body.type", "int"),
    "account": ("body.account", "binary"),
    "recipient": ("body.recipient", "binary"),
    "amount": ("body.amount", "binary"),
    "payload": ("body.payload", "binary"),
}


def flatten_txs(
    blocks: DataFrame, carry: tuple[str, ...] = (), fields: tuple[str, ...] = tuple(TX_FIELDS)
) -> DataFrame:
    """One row per tx of the given blocks, with its block's height and time.

    Blocks with a NULL body, NULL tx list or no txs give no rows.  ``carry``
    names block-level columns (such as an arrival's ``seq``) kept on each tx.
    Only ``fields`` are read: Spark can't see past an explode which parts of a
    nested tx are used, so they are picked before it.  Copies of a block give
    copies of its txs (see :func:`distinct_txs`).
    """
    shape = ", ".join(f"{f}: {TX_FIELDS[f][1]}" for f in fields)
    picked = F.arrays_zip(*[F.col(f"body.txs.{TX_FIELDS[f][0]}") for f in fields]).cast(f"array<struct<{shape}>>")
    narrow = blocks.select(
        *carry,
        F.col("hash").alias("block_hash"),
        F.col("header.block_no").alias("blockno"),
        F.col("header.timestamp_ns").alias("timestamp_ns"),
        picked.alias("txs"),
    )
    block_columns = [*carry, "block_hash", "blockno", "timestamp_ns"]
    exploded = narrow.select(*block_columns, F.posexplode("txs").alias("tx_index", "tx"))
    return exploded.select(*block_columns, F.col("tx_index").cast("int").alias("tx_index"), "tx.*")


def distinct_txs(txs: DataFrame) -> DataFrame:
    """One row per place in a block; call it on rows that are already narrow."""
    return txs.dropDuplicates(["block_hash", "tx_index"])


def is_name_tx() -> Column:
    """A governance tx sent to the name service."""
    return (F.col("type") == 1) & (F.col("recipient") == F.lit(NAME_SERVICE))


def classify(type_col: Column, recipient: Column, payload: Column, call_name: Column) -> tuple[Column, Column]:
    """(category, method) by the first matching rule.

    ``recipient`` is the raw recipient bytes (before any name resolution) and
    ``call_name`` the decoded call name, '' when the payload does not parse.
    """
    m = F.lower(call_name)
    has_payload = ~enc.is_blank(payload)
    enterprise = F.when(m.endswith("cluster"), "cluster").when(m.endswith("conf"), "conf").otherwise("enterprise")
    names = F.when(m.endswith("updatename"), "nameupdate").when(m.endswith("createname"), "namecreate").otherwise("name")
    voting = m.endswith("vote") | m.endswith("votedao") | m.endswith("votebp") | m.endswith("proposal")
    system = F.when(m.endswith("stake"), "staking").when(voting, "voting").otherwise("system")

    to_service = (recipient == F.lit(ENTERPRISE)) | (recipient == F.lit(NAME_SERVICE)) | (recipient == F.lit(SYSTEM))
    category = (
        F.when(type_col == 2, F.lit("redeploy"))
        .when(enc.is_blank(recipient) & has_payload, F.lit("deploy"))
        .when(recipient == F.lit(ENTERPRISE), enterprise)
        .when(recipient == F.lit(NAME_SERVICE), names)
        .when(recipient == F.lit(SYSTEM), system)
        .when(type_col == 1, F.lit("governance"))
        .when(call_name != "", F.lit("call"))
        .when(has_payload, F.lit("payload"))
        .otherwise(F.lit(""))
    )
    before_service = (type_col == 2) | (enc.is_blank(recipient) & has_payload)
    method = (
        F.when(before_service, F.lit(""))
        .when(to_service, m)
        .when(category == "call", call_name)
        .otherwise(F.lit(""))
    )
    return category, enc.cut_utf8(method, MAX_METHOD_BYTES)


TOKEN_KEYWORDS = [b"balanceOf", b"transfer", b"symbol"]


def is_token_candidate(recipient: Column, payload: Column) -> Column:
    """A deployment whose code mentions every token keyword (case-sensitive)."""
    cond = enc.is_blank(recipient) & ~enc.is_blank(payload)
    for word in TOKEN_KEYWORDS:
        cond = cond & F.contains(payload, F.lit(word))
    return cond


def decoded_txs(txs: DataFrame) -> DataFrame:
    """Flattened txs with the decoded call, category, method and token-candidate flag.

    The payload is decoded once here and then dropped: everything downstream
    needs only what was derived from it, which keeps later shuffles narrow.
    """
    with_call = txs.withColumn("call", decode_call(F.col("payload")))
    category, method = classify(F.col("type"), F.col("recipient"), F.col("payload"), F.col("call.call_name"))
    return with_call.select(
        *[c for c in txs.columns if c != "payload"],
        "call",
        category.alias("category"),
        method.alias("method"),
        is_token_candidate(F.col("recipient"), F.col("payload")).alias("token_candidate"),
        F.coalesce(F.length("payload"), F.lit(0)).cast("long").alias("payload_bytes"),
    )


def first_tx_per_hash(txs: DataFrame, columns: list[str]) -> DataFrame:
    """One row per tx hash, from the lowest height holding it.

    A min-by aggregate rather than a window: it combines map-side, so a hash
    repeated across many blocks never gathers its copies in one task.
    """
    keep = F.struct(*[F.col(c) for c in columns])
    return (
        txs.groupBy(F.coalesce("tx_hash", F.lit(b"")).alias("tx_hash"))
        .agg(F.min_by(keep, F.struct("blockno", "block_hash", "tx_index")).alias("r"))
        .select("tx_hash", "r.*")
    )


def tx_rows(decoded: DataFrame, transfer_counts: DataFrame, name_states: DataFrame, range_width: int) -> DataFrame:
    """The tx table.

    ``decoded`` is :func:`decoded_txs` over distinct blocks, ``transfer_counts``
    has ``tx_hash`` and ``token_transfers`` (the tx's rows in the token
    transfer table).
    """
    from ledgerlake.operators.names import resolve_accounts

    base = first_tx_per_hash(
        decoded,
        ["blockno", "timestamp_ns", "type", "account", "recipient", "amount", "category", "method"],
    )
    # If the first tx of a hash names an account, it is also the first of those that do.
    naming = decoded.where(enc.needs_resolution(F.col("account")) | enc.needs_resolution(F.col("recipient")))
    naming = first_tx_per_hash(naming, ["blockno", "account", "recipient"])
    # Python functions hide how rows are partitioned, so both joins by hash come before texts are encoded.
    base = base.join(transfer_counts, "tx_hash", "left")
    parties = {"account": "from", "recipient": "to"}
    base = resolve_accounts(base, parties, "blockno", ["tx_hash"], name_states, range_width, naming)
    with_counts = base.withColumn("digits", enc.amount_digits(F.col("amount")))
    return with_counts.select(
        enc.base58(F.col("tx_hash")).alias("id"),
        enc.timestamp_from_ns(F.col("timestamp_ns")).alias("ts"),
        "blockno",
        "from",
        "to",
        F.col("digits").alias("amount"),
        enc.scaled_float(F.col("digits")).alias("amount_float"),
        enc.type_name(F.col("type")).alias("type"),
        "category",
        "method",
        F.coalesce(F.col("token_transfers"), F.lit(0)).cast("long").alias("token_transfers"),
    )
