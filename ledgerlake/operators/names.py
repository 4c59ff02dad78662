"""Account names: resolution as of a height, and the name table.

An account of at most 12 bytes that is not an internal name is a name
registered in the name service.  It is shown as the address it pointed to at
the height where it was used; a name with no registration at or before that
height is shown as ``UNRESOLVED: <name>``.  Resolution is one hop: the
destination is encoded, never looked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import encoding as enc
from ledgerlake.functions.encoding import account_text_sql, checksummed_sql, needs_resolution_sql, with_base58_sql
from ledgerlake.operators.asof import asof_latest
from ledgerlake.operators.transactions import is_name_tx

# Heights per range of the as-of join; bounds the rows of one name that
# share a window partition.
DEFAULT_RANGE_WIDTH = 10_000

UNRESOLVED_PREFIX = "UNRESOLVED: "

# Values the reference SQL below encodes: block and tx hashes, and the
# checksummed form of every address that can be shown.
_REFERENCE_BINARIES = f"""
SELECT hash AS bin FROM blocks
UNION ALL SELECT {checksummed_sql('header.consensus')} FROM blocks
UNION ALL SELECT {checksummed_sql('destination')} FROM name_states"""


def _asof_sql(probes: str) -> str:
    """Reference SQL CTEs: for distinct (name, h) of ``probes``, the latest
    name_states row with block_no <= h (``found`` is NULL without one)."""
    return f""", probes AS (
    SELECT DISTINCT name, h FROM ({probes})
), ranked AS (
    SELECT p.name, p.h, ns.destination,
           ROW_NUMBER() OVER (PARTITION BY p.name, p.h ORDER BY ns.block_no DESC, ns.seq DESC) AS rn
    FROM probes p JOIN name_states ns ON ns.name = p.name AND ns.block_no <= p.h
), resolved AS (
    SELECT p.name, p.h,
           CASE WHEN r.name IS NULL THEN '{UNRESOLVED_PREFIX}' || p.name ELSE {account_text_sql('r.destination')} END AS txt
    FROM probes p LEFT JOIN ranked r ON r.name = p.name AND r.h = p.h AND r.rn = 1
)"""


# Reference SQL over ``name_states``: each name's latest destination.
NAME_CURRENT_ADDRESS_SQL = with_base58_sql(
    f"SELECT {checksummed_sql('destination')} AS bin FROM name_states",
    """, latest AS (
    SELECT name, block_no, destination FROM (
        SELECT name, block_no, destination,
               ROW_NUMBER() OVER (PARTITION BY name ORDER BY block_no DESC, seq DESC) AS rn
        FROM name_states
    ) WHERE rn = 1
)
SELECT name, block_no,
       CASE WHEN destination IS NULL OR octet_length(destination) = 0 THEN ''
            ELSE (SELECT txt FROM b58_out WHERE bin = """ + checksummed_sql("destination") + """) END AS address
FROM latest""",
)

# Reference SQL over ``blocks`` and ``name_states``: each distinct block's
# reward account, resolved as of the block's height, and reward amount.
BLOCK_REWARDS_SQL = with_base58_sql(
    _REFERENCE_BINARIES,
    """, distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header FROM blocks GROUP BY hash
), b AS (
    SELECT hash, header.block_no AS h, header.consensus AS c FROM distinct_blocks
)""" + _asof_sql(f"SELECT decode(c) AS name, h FROM b WHERE {needs_resolution_sql('c')}") + f"""
SELECT o.txt AS id,
       CASE WHEN b.c IS NULL OR octet_length(b.c) = 0 THEN ''
            WHEN {needs_resolution_sql('b.c')} THEN r.txt
            ELSE {account_text_sql('b.c')} END AS reward_account,
       CASE WHEN b.c IS NULL OR octet_length(b.c) = 0 THEN '' ELSE '{enc.BLOCK_REWARD}' END AS reward_amount
FROM b
JOIN b58_out o ON o.bin = b.hash
LEFT JOIN resolved r ON r.name = try(decode(b.c)) AND r.h = b.h""",
)

# Reference SQL over ``blocks`` and ``name_states``: rewarded blocks and the
# exact total reward per reward account.
PRODUCER_REWARDS_SQL = (
    "WITH rewards AS (" + BLOCK_REWARDS_SQL + ")\n"
    "SELECT reward_account, COUNT(*) AS blocks, "
    f"CAST(CAST(COUNT(*) AS HUGEINT) * {enc.BLOCK_REWARD} AS VARCHAR) AS total_reward "
    "FROM rewards WHERE reward_account <> '' GROUP BY reward_account"
)

# Reference SQL over ``blocks`` and ``name_states``: each tx party that is a
# short name, with what it pointed to at the tx's height.
RESOLVED_PARTIES_SQL = with_base58_sql(
    _REFERENCE_BINARIES,
    f""", distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
), txs AS (
    SELECT hash AS block_hash, header.block_no AS h, UNNEST(body.txs) AS tx, UNNEST(range(0, LEN(body.txs))) AS tx_index
    FROM distinct_blocks WHERE COALESCE(LEN(body.txs), 0) > 0
), parties AS (
    SELECT block_hash, h, tx_index, 'from' AS role, tx.body.account AS raw FROM txs
    UNION ALL
    SELECT block_hash, h, tx_index, 'to' AS role, tx.body.recipient AS raw FROM txs
), named AS (
    SELECT block_hash, h, tx_index, role, decode(raw) AS name FROM parties WHERE {needs_resolution_sql('raw')}
)""" + _asof_sql("SELECT name, h FROM named") + """
SELECT o.txt AS block_id, CAST(n.tx_index AS INTEGER) AS tx_index, n.role, n.name, r.txt AS resolved
FROM named n
JOIN b58_out o ON o.bin = n.block_hash
JOIN resolved r ON r.name = n.name AND r.h = n.h""",
)


def resolution_table(probes: DataFrame, name_states: DataFrame, range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """``(name, height) -> resolved`` for distinct probes.

    ``probes`` has string ``name`` and long ``height``; ``name_states`` is the
    de-duplicated name history (name, block_no, seq, destination).
    """
    found = asof_latest(
        probes.select("name", "height"),
        name_states.select(
            "name",
            F.col("block_no").alias("height"),
            "seq",
            F.coalesce(F.col("destination"), F.lit(b"")).alias("destination"),
        ),
        key="name",
        position="height",
        tiebreak="seq",
        value="destination",
        range_width=range_width,
    )
    return found.select(
        "name",
        "height",
        F.when(F.col("_found").isNull(), F.concat(F.lit(UNRESOLVED_PREFIX), F.col("name")))
        .otherwise(enc.encode_account(F.col("_found.v")))
        .alias("resolved"),
    )


def resolve_accounts(
    df: DataFrame,
    columns: dict[str, str],
    height_col: str,
    key: list[str],
    name_states: DataFrame,
    range_width: int = DEFAULT_RANGE_WIDTH,
    named_in: DataFrame | None = None,
) -> DataFrame:
    """Add a resolved text column for each binary account column.

    ``columns`` maps an input binary column to the output column name.  Rows with
    equal ``key`` have equal accounts and heights.  Only accounts that are names are looked up; what they stood for
    is joined back by ``key``.  Rows that come partitioned by it are not shuffled again.

    The lookup reads its rows several times.  ``named_in`` spares it ``df`` itself, if that takes a
    shuffle or a costly column to build: it has the same keys, accounts and heights, at least of all rows with a name.
    """
    named = (df if named_in is None else named_in).select(
        *key,
        F.col(height_col).alias("height"),
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(c).alias("raw")) for c, t in columns.items()])).alias("p"),
    ).where(enc.needs_resolution(F.col("p.raw")))
    named = named.select(*key, "height", "p.target", F.col("p.raw").cast("string").alias("name"))
    table = resolution_table(named.select("name", "height").distinct(), name_states, range_width)
    found = named.join(table, ["name", "height"]).groupBy(*key).agg(
        *[F.max(F.when(F.col("target") == t, F.col("resolved"))).alias(f"_{t}") for t in columns.values()]
    )
    out = df.join(found, key, "left")
    for source, target in columns.items():
        text = F.when(enc.needs_resolution(F.col(source)), F.col(f"_{target}")).otherwise(enc.encode_account(F.col(source)))
        out = out.withColumn(target, text).drop(f"_{target}")
    return out


def resolved_party_rows(txs: DataFrame, name_states: DataFrame, range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """One row per tx party that needs resolving: block_hash, tx_index, role, name, resolved."""
    parties = txs.select(
        "block_hash",
        "tx_index",
        "blockno",
        F.explode(
            F.array(
                F.struct(F.lit("from").alias("role"), F.col("account").alias("raw")),
                F.struct(F.lit("to").alias("role"), F.col("recipient").alias("raw")),
            )
        ).alias("p"),
    ).where(enc.needs_resolution(F.col("p.raw")))
    parties = parties.select(
        "block_hash", "tx_index", F.col("blockno").alias("height"), F.col("p.role").alias("role"), F.col("p.raw").cast("string").alias("name")
    )
    table = resolution_table(parties.select("name", "height"), name_states, range_width)
    return parties.join(table, ["name", "height"], "left")


def name_rows(
    txs: DataFrame, name_states: DataFrame, range_width: int = DEFAULT_RANGE_WIDTH, per: tuple[str, ...] = ()
) -> DataFrame:
    """The name table from decoded txs (one row per id, highest height kept).

    ``txs`` are the decoded txs of distinct blocks (see
    :func:`ledgerlake.operators.transactions.decoded_txs`).  Every governance
    tx sent to ``chain.name`` gives a row; no receipt is checked.  The name is
    the first call argument; a create records the resolved sender, an update
    its second argument; anything unparsable gives the name ``error``.
    ``per`` adds grouping columns (such as an arrival's ``seq``), giving one
    row per id and value of those columns.
    """
    name_txs = txs.where(is_name_tx())
    ok = F.col("call.args_ok") & (F.size("call.args") >= 1)
    is_create = F.col("call.call_name") == "v1createName"
    is_update = F.col("call.call_name") == "v1updateName"
    ok = ok & ~(is_update & (F.size("call.args") < 2))
    rows = name_txs.select(
        *per,
        "tx_hash",
        "blockno",
        "account",
        "block_hash",
        ok.alias("ok"),
        is_create.alias("is_create"),
        F.when(ok, F.col("call.args")[0]).otherwise(F.lit("error")).alias("name"),
        F.when(ok & is_update, F.col("call.args")[1]).otherwise(F.lit("")).alias("update_address"),
    )
    # Only creates need the sender resolved; keep the lookup to those rows.
    rows = rows.withColumn("sender", F.when(F.col("ok") & F.col("is_create"), F.col("account")))
    rows = resolve_accounts(rows, {"sender": "sender_text"}, "blockno", ["tx_hash", "blockno"], name_states, range_width)
    rows = rows.withColumn(
        "address",
        F.when(F.col("ok") & F.col("is_create"), F.col("sender_text")).otherwise(F.col("update_address")),
    )
    latest = rows.groupBy("tx_hash", "name", *per).agg(
        F.max_by(F.struct("blockno", "address"), F.col("blockno")).alias("r")
    )
    latest = latest.withColumn("tx", enc.base58(F.col("tx_hash")))
    return latest.select(
        F.concat_ws("-", F.col("name"), F.col("tx")).alias("id"),
        "name",
        F.col("r.address").alias("address"),
        F.col("r.blockno").alias("blockno"),
        "tx",
        *per,
    )


def current_addresses(name_states: DataFrame) -> DataFrame:
    """Where each name points at its latest (block_no, seq)."""
    latest = name_states.groupBy("name").agg(
        F.max_by(F.struct("block_no", "destination"), F.struct("block_no", "seq")).alias("r")
    )
    return latest.select(
        "name",
        F.col("r.block_no").alias("block_no"),
        F.when(enc.is_blank(F.col("r.destination")), F.lit("")).otherwise(enc.base58check(F.col("r.destination"))).alias("address"),
    )


# Reference SQL over ``blocks`` and ``name_states``: names that did not
# resolve where used (the parties of each tx's first copy, by height, block
# hash and position, and each block's reward account), with their number of uses.
UNRESOLVED_NAMES_SQL = with_base58_sql(
    _REFERENCE_BINARIES,
    f""", distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
), txs AS (
    SELECT hash AS block_hash, header.block_no AS h, UNNEST(body.txs) AS tx, UNNEST(range(0, LEN(body.txs))) AS tx_index
    FROM distinct_blocks WHERE COALESCE(LEN(body.txs), 0) > 0
), first_txs AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY tx.hash ORDER BY h, block_hash, tx_index) AS rn FROM txs
    ) WHERE rn = 1
), parties AS (
    SELECT h, tx.body.account AS raw FROM first_txs
    UNION ALL SELECT h, tx.body.recipient AS raw FROM first_txs
    UNION ALL SELECT header.block_no AS h, header.consensus AS raw FROM distinct_blocks
), named AS (
    SELECT decode(raw) AS name, h FROM parties WHERE {needs_resolution_sql('raw')}
)""" + _asof_sql("SELECT name, h FROM named") + f"""
SELECT n.name, COUNT(*) AS uses
FROM named n JOIN resolved r ON r.name = n.name AND r.h = n.h
WHERE r.txt = '{UNRESOLVED_PREFIX}' || n.name
GROUP BY n.name""",
)
