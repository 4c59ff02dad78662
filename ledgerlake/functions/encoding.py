"""Column functions that render raw ledger bytes as text.

Hashes and addresses travel as raw bytes through every join; they are turned
into text only at the end, on the rows that are actually output.

Base58 and big-integer digits are radix changes of numbers wider than 64 bits,
which no built-in Spark function performs exactly (``conv`` stops at 64 bits
and decimals at 38 digits).  They run as Arrow-batched pandas UDFs; everything
around them (checksums, branching, casts) stays in JVM expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bitcoin base58 alphabet.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Version byte prefixed to an account before base58check encoding.
ADDRESS_VERSION = 0x42

# Internal account names that are rendered as text whatever their length.
INTERNAL_NAMES = ["chain.name", "chain.system", "chain.enterprise", "chain.vault"]

# Longest account that is a name rather than an address.
MAX_NAME_BYTES = 12

# Block reward credited to the consensus account of each block.
BLOCK_REWARD = "160000000000000000"

# Text of the tx type numbers 0..6.
TX_TYPE_NAMES = ["NORMAL", "GOVERNANCE", "REDEPLOY", "FEEDELEGATION", "TRANSFER", "CALL", "DEPLOY"]


def _radix_sql_cte(prefix: str, radix: int, alphabet: str, zero_byte_digit: str | None) -> str:
    """Reference SQL (DuckDB) for a radix change of big-endian binary numbers.

    The common table expressions turn every distinct value of
    ``{prefix}_in(bin BLOB)`` into ``{prefix}_out(bin, txt)``.  The number is
    held as 64-bit limbs; each recursion step divides it by ``radix`` and
    takes the remainder as the next digit.  The remainder carried into limb i
    is the remainder of the limbs before it, which (with 2^64 mod radix known)
    is a sum over those limbs, so one step is a single list expression.  Each
    leading zero byte becomes ``zero_byte_digit``; without one, zero is
    written as the alphabet's first digit.
    """
    carry = (1 << 64) % radix
    leading = (
        f"repeat('{zero_byte_digit}', CAST(zeros AS INTEGER)) || digits"
        if zero_byte_digit is not None
        else f"CASE WHEN digits = '' THEN '{alphabet[0]}' ELSE digits END"
    )
    return f"""
{prefix}_start AS (
    SELECT bin,
           (length(hex(bin)) - length(ltrim(hex(bin), '0'))) // 2 AS zeros,
           lpad(hex(bin), CAST(ceil(length(hex(bin)) / 16) * 16 AS INTEGER), '0') AS padded
    FROM (SELECT DISTINCT bin FROM {prefix}_in WHERE bin IS NOT NULL)
), {prefix}_limbs AS (
    SELECT bin, zeros,
           list_transform(range(0, length(padded) // 16),
                          lambda i: CAST(CAST('0x' || substr(padded, i * 16 + 1, 16) AS UBIGINT) AS HUGEINT)) AS limbs
    FROM {prefix}_start
), {prefix}_steps(bin, zeros, limbs, digits) AS (
    SELECT bin, zeros, limbs, '' FROM {prefix}_limbs
    UNION ALL
    SELECT bin, zeros,
           list_transform(range(0, len(limbs)), lambda i:
               (COALESCE(list_sum(list_transform(range(0, i), lambda j:
                    (limbs[j + 1] % {radix}) * CAST(pow({carry}, i - 1 - j) AS HUGEINT) % {radix})), 0) % {radix}
                * CAST(18446744073709551616 AS HUGEINT) + limbs[i + 1]) // {radix}),
           substr('{alphabet}',
                  CAST(COALESCE(list_sum(list_transform(range(0, len(limbs)), lambda j:
                      (limbs[j + 1] % {radix}) * CAST(pow({carry}, len(limbs) - 1 - j) AS HUGEINT) % {radix})), 0)
                       % {radix} AS INTEGER) + 1,
                  1) || digits
    FROM {prefix}_steps
    WHERE list_max(limbs) > 0
), {prefix}_out AS (
    SELECT bin, {leading} AS txt FROM {prefix}_steps WHERE list_max(limbs) = 0
)"""


# Reference SQL for base58 (leading zero bytes as '1'): b58_in(bin) -> b58_out(bin, txt).
BASE58_SQL_CTE = _radix_sql_cte("b58", 58, BASE58_ALPHABET, "1")

# Reference SQL for exact decimal digits of unsigned big-endian numbers:
# dec_in(bin) -> dec_out(bin, txt).  Empty input has no row; it reads as '0'.
DECIMAL_SQL_CTE = _radix_sql_cte("dec", 10, "0123456789", None)


def with_base58_sql(binaries: str, rest: str) -> str:
    """A reference query that may join ``b58_out(bin, txt)``.

    ``binaries`` selects one BLOB column ``bin`` (the values to encode);
    ``rest`` continues the WITH list (``, name AS (...)``, optional) and ends
    with the final SELECT.
    """
    return f"WITH RECURSIVE b58_in AS ({binaries}),{BASE58_SQL_CTE}{rest}"


def _blob(text: str) -> str:
    return f"'{text}'::BLOB"


def checksummed_sql(x: str) -> str:
    """Reference SQL expression: version byte, the bytes of ``x``, then the
    first 4 bytes of double SHA-256 of both (base58 of it is the address)."""
    versioned = f"('\\x{ADDRESS_VERSION:02x}'::BLOB || {x})"
    return f"({versioned} || unhex(sha256(unhex(sha256({versioned}))))[1:4])"


def needs_resolution_sql(x: str) -> str:
    """Reference SQL predicate: ``x`` is a short name that is not internal."""
    internal = ", ".join(_blob(n) for n in INTERNAL_NAMES)
    return f"({x} IS NOT NULL AND octet_length({x}) BETWEEN 1 AND {MAX_NAME_BYTES} AND {x} NOT IN ({internal}))"


def account_text_sql(x: str) -> str:
    """Reference SQL expression: an account as text, a name as itself, an
    address as base58check (looked up in ``b58_out``, which must hold
    ``checksummed_sql`` of it)."""
    internal = ", ".join(_blob(n) for n in INTERNAL_NAMES)
    return (
        f"(CASE WHEN {x} IS NULL OR octet_length({x}) = 0 THEN '' "
        f"WHEN octet_length({x}) <= {MAX_NAME_BYTES} OR {x} IN ({internal}) THEN decode({x}) "
        f"ELSE (SELECT txt FROM b58_out WHERE bin = {checksummed_sql(x)}) END)"
    )

def _base58(raw: bytes) -> str:
    number = int.from_bytes(raw, "big")
    digits = []
    while number:
        number, rest = divmod(number, 58)
        digits.append(BASE58_ALPHABET[rest])
    zeros = len(raw) - len(raw.lstrip(b"\0"))
    return "1" * zeros + "".join(reversed(digits))


def _base58_alike(values: list[bytes]) -> list[str]:
    """Base58 texts of values of one length, all divided by 58 ** 5 at once."""
    count, size = len(values), len(values[0])
    words = -(-size // 4)
    raw = np.frombuffer(b"".join(values), np.uint8).reshape(count, size)
    padded = np.zeros((count, words * 4), np.uint8)
    padded[:, words * 4 - size :] = raw
    number = padded.view(">u4").T.astype(np.uint64)
    width = 5 * (int(size * 8 / np.log2(58) / 5) + 1)
    digits = np.empty((count, width), np.uint8)
    for end in range(width, 0, -5):
        rest = np.zeros(count, np.uint64)
        for i in range(words):
            part = (rest << np.uint64(32)) | number[i]
            number[i] = part // np.uint64(58**5)
            rest = part - number[i] * np.uint64(58**5)
        rest = rest.astype(np.uint32)
        for at in range(end - 1, end - 6, -1):
            digits[:, at] = rest % np.uint32(58)
            rest //= np.uint32(58)
    # Leading zero digits go; each leading zero byte becomes a '1'.
    first = np.where(digits.any(axis=1), (digits != 0).argmax(axis=1), width).tolist()
    zeros = np.where(raw.any(axis=1), (raw != 0).argmax(axis=1), size).tolist()
    text = np.frombuffer(BASE58_ALPHABET.encode(), np.uint8)[digits].tobytes().decode()
    return ["1" * z + text[i * width + f : (i + 1) * width] for i, (z, f) in enumerate(zip(zeros, first))]


# Hashes and addresses have few lengths, none of them above this.  Only so many values of a length are worth an array.
_ALIKE_BYTES, _ALIKE_VALUES = 64, 50


@F.pandas_udf(T.StringType())
def _base58_udf(values: pd.Series) -> pd.Series:
    by_length: dict[int, list[int]] = {}
    raws = [None if raw is None else bytes(raw) for raw in values]
    for at, raw in enumerate(raws):
        if raw is not None:
            by_length.setdefault(len(raw), []).append(at)
    texts: list[str | None] = [None] * len(raws)
    for length, places in by_length.items():
        some = [raws[at] for at in places]
        alike = 0 < length <= _ALIKE_BYTES and len(some) >= _ALIKE_VALUES
        for at, text in zip(places, _base58_alike(some) if alike else map(_base58, some)):
            texts[at] = text
    return pd.Series(texts, index=values.index, dtype=object)


def _decimal(number: int) -> str:
    """Decimal digits of a number of any size; Python converts only a few thousand at once."""
    if number.bit_length() < 10_000:
        return str(number)
    low = number.bit_length() * 3 // 20
    upper, rest = divmod(number, 10**low)
    return _decimal(upper) + _decimal(rest).zfill(low)


def decimal_text(number: int) -> str:
    """Decimal digits of a whole number of any size, with ``-`` if it is negative."""
    return f"-{_decimal(-number)}" if number < 0 else _decimal(number)


def _digits(raw: bytes) -> str:
    return _decimal(int.from_bytes(raw, "big")) if raw else "0"


@F.pandas_udf(T.StringType())
def _digits_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda raw: "0" if raw is None else _digits(bytes(raw)))


def base58(col: Column) -> Column:
    """Base58 text of a binary column; each leading zero byte becomes '1'."""
    return _base58_udf(col)


def checksummed(col: Column) -> Column:
    """Version byte, the bytes, then the first 4 bytes of double SHA-256 of both."""
    versioned = F.concat(F.lit(bytes([ADDRESS_VERSION])), col)
    check = F.unhex(F.substring(F.sha2(F.unhex(F.sha2(versioned, 256)), 256), 1, 8))
    return F.concat(versioned, check)


def base58check(col: Column) -> Column:
    return base58(checksummed(col))


def is_blank(col: Column) -> Column:
    """NULL and empty binary mean the same thing."""
    return col.isNull() | (F.length(col) == 0)


def is_internal(col: Column) -> Column:
    return col.isin([n.encode() for n in INTERNAL_NAMES])


def encode_account(col: Column) -> Column:
    """An account as text: '' when blank, names as their bytes, else base58check."""
    return (
        F.when(is_blank(col), F.lit(""))
        .when((F.length(col) <= MAX_NAME_BYTES) | is_internal(col), col.cast("string"))
        .otherwise(base58check(col))
    )


def needs_resolution(col: Column) -> Column:
    """Short, non-internal account names are looked up in the name service."""
    return ~is_blank(col) & (F.length(col) <= MAX_NAME_BYTES) & ~is_internal(col)


def amount_digits(col: Column) -> Column:
    """Unsigned big-endian bytes as decimal digits without leading zeros; '0' when blank."""
    return _digits_udf(col)


def scaled_float(digits: Column, exponent: int = 18) -> Column:
    """``digits / 10^exponent`` rounded once to single precision.

    Casting the decimal text straight to float rounds once; going through a
    double would round twice and can land on a different float.
    """
    return F.concat(digits, F.lit(f"e-{exponent}")).cast("float")


def timestamp_from_ns(ns: Column) -> Column:
    """Nanoseconds since the epoch, floored to microseconds, as a UTC timestamp.

    The division runs on an exact decimal: a double cannot hold a nanosecond
    count of today exactly.
    """
    micros = (ns - F.pmod(ns, F.lit(1000))).cast("decimal(20,0)") / F.lit(1000)
    return F.timestamp_micros(micros.cast("long"))


def type_name(col: Column) -> Column:
    expr = F.when(col.isNull(), F.lit(""))
    for number, text in enumerate(TX_TYPE_NAMES):
        expr = expr.when(col == number, F.lit(text))
    return expr.otherwise(col.cast("string"))


def cut_utf8(col: Column, max_bytes: int) -> Column:
    """First ``max_bytes`` UTF-8 bytes of a string; a split character becomes U+FFFD."""
    return F.make_valid_utf8(F.substring(F.encode(col, "UTF-8"), 1, max_bytes).cast("string"))
