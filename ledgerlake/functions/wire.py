"""Serialized protocol-buffer size of a block, computed from its columns.

Every field number of the block, header, body, tx and tx body messages is
below 16, so each tag is one byte.  With ``v(x)`` the varint length of ``x``
(10 bytes for a negative number):

* a bytes field of ``n`` bytes costs ``1 + v(n) + n``, nothing when empty;
* an integer field costs ``1 + v(x)``, nothing when zero;
* a present sub-message of ``n`` bytes costs ``1 + v(n) + n`` even when
  ``n = 0``, nothing when absent;
* each element of a repeated message field is one sub-message.

The size is one SQL expression, built as text and parsed once.  Message
lengths are bound once through one-element ``aggregate`` calls so nested
messages do not repeat their sub-expressions, and the per-tx sum is an
``aggregate`` over the block's tx array: everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake import schemas


def _varint(x: str) -> str:
    # ceil(bit length / 7); bin() of a negative long has 64 digits, giving 10.
    return f"CAST(ceil(length(bin({x})) / 7) AS BIGINT)"


def _bytes(field: str) -> str:
    n = f"CAST(coalesce(length({field}), 0) AS BIGINT)"
    return f"aggregate(array({n}), 0L, (_a, _n) -> IF(_n > 0, 1 + {_varint('_n')} + _n, 0L))"


def _int(field: str) -> str:
    return f"IF(coalesce({field}, 0) <> 0, 1 + {_varint(f'CAST({field} AS BIGINT)')}, 0L)"


def _message(present: str, length: str) -> str:
    return f"IF({present}, aggregate(array(CAST({length} AS BIGINT)), 0L, (_a, _m) -> 1 + {_varint('_m')} + _m), 0L)"


def _fields(prefix: str, fields) -> str:
    parts = []
    for field in fields:
        ref = f"{prefix}.{field.name}"
        parts.append(_bytes(ref) if field.dataType.typeName() == "binary" else _int(ref))
    return " + ".join(parts)


def block_size_sql(hash_col: str = "hash", header: str = "header", body: str = "body") -> str:
    tx_body_fields = schemas.BLOCKS["body"].dataType["txs"].dataType.elementType["body"].dataType.fields
    tx_len = f"{_bytes('_t.hash')} + {_message('_t.body IS NOT NULL', _fields('_t.body', tx_body_fields))}"
    txs_len = (
        f"coalesce(aggregate(transform({body}.txs, _t -> IF(_t IS NULL, NULL, {tx_len})), 0L, "
        f"(_s, _x) -> _s + IF(_x IS NULL, 0L, 1 + {_varint('_x')} + _x)), 0L)"
    )
    header_len = _fields(header, schemas.HEADER.fields)
    return (
        f"{_bytes(hash_col)} + {_message(f'{header} IS NOT NULL', header_len)}"
        f" + {_message(f'{body} IS NOT NULL', txs_len)}"
    )


def block_size(hash_col: str = "hash", header: str = "header", body: str = "body") -> Column:
    """Wire size of a block given the names of its hash, header and body columns."""
    return F.expr(block_size_sql(hash_col, header, body))


# Reference SQL (DuckDB) for the same sizes, written as plain per-field CASE
# expressions over an unnested tx list, as a check of the expression above.
def _ref_varint(x: str) -> str:
    # Varint bytes: one per 7 bits; thresholds 2^7, 2^14, ..., 2^56; negatives take 10.
    steps = " ".join(f"WHEN {x} < {1 << (7 * k)} THEN {k}" for k in range(1, 9))
    return f"(CASE WHEN {x} < 0 THEN 10 {steps} ELSE 9 END)"


def _ref_bytes(x: str) -> str:
    n = f"COALESCE(octet_length({x}), 0)"
    return f"(CASE WHEN {n} > 0 THEN 1 + {_ref_varint(n)} + {n} ELSE 0 END)"


def _ref_int(x: str) -> str:
    return f"(CASE WHEN COALESCE({x}, 0) <> 0 THEN 1 + {_ref_varint(f'CAST({x} AS BIGINT)')} ELSE 0 END)"


def _ref_fields(prefix: str, fields) -> str:
    return " + ".join(
        _ref_bytes(f"{prefix}.{f.name}") if f.dataType.typeName() == "binary" else _ref_int(f"{prefix}.{f.name}")
        for f in fields
    )


def _ref_message(present: str, n: str) -> str:
    return f"(CASE WHEN {present} THEN 1 + {_ref_varint(n)} + {n} ELSE 0 END)"


def _block_sizes_sql() -> str:
    from ledgerlake.functions.encoding import with_base58_sql

    tx_body_fields = schemas.BLOCKS["body"].dataType["txs"].dataType.elementType["body"].dataType.fields
    return with_base58_sql(
        "SELECT hash AS bin FROM blocks",
        f""", distinct_blocks AS (
    SELECT hash, ANY_VALUE(header) AS header, ANY_VALUE(body) AS body FROM blocks GROUP BY hash
), txs AS (
    SELECT hash AS block_hash, UNNEST(body.txs) AS t FROM distinct_blocks WHERE COALESCE(LEN(body.txs), 0) > 0
), tx_bodies AS (
    SELECT block_hash, t, CASE WHEN t.body IS NULL THEN NULL ELSE {_ref_fields('t.body', tx_body_fields)} END AS body_len
    FROM txs
), tx_lengths AS (
    SELECT block_hash, t, {_ref_bytes('t.hash')} + {_ref_message('body_len IS NOT NULL', 'COALESCE(body_len, 0)')} AS n
    FROM tx_bodies
), per_block AS (
    SELECT block_hash, SUM(CASE WHEN t IS NULL THEN 0 ELSE 1 + {_ref_varint('n')} + n END) AS txs_len
    FROM tx_lengths GROUP BY block_hash
), parts AS (
    SELECT d.hash, d.header, d.body, {_ref_fields('d.header', schemas.HEADER.fields)} AS header_len,
           COALESCE(p.txs_len, 0) AS txs_len
    FROM distinct_blocks d LEFT JOIN per_block p ON p.block_hash = d.hash
)
SELECT o.txt AS id,
       CAST({_ref_bytes('hash')} + {_ref_message('header IS NOT NULL', 'header_len')}
            + {_ref_message('body IS NOT NULL', 'txs_len')} AS BIGINT) AS size
FROM parts JOIN b58_out o ON o.bin = parts.hash""",
    )


# Reference SQL over ``blocks``: the wire size of each distinct block.
BLOCK_SIZES_SQL = _block_sizes_sql()
