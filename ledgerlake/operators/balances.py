"""Exact sums of amounts of any length, per account."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.encoding import decimal_text

LIMB_DIGITS = 18


def _limbs(digits: Column) -> Column:
    """Decimal digits cut into numbers of 18 digits, lowest first, each with the sign of the whole."""
    lowest_first = F.reverse(F.ltrim(digits, F.lit("-")))
    count = F.greatest(F.ceil(F.length(lowest_first) / F.lit(LIMB_DIGITS)), F.lit(1)).cast("int")
    sign = F.when(digits.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    return F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.reverse(F.substring(lowest_first, i * LIMB_DIGITS + 1, F.lit(LIMB_DIGITS))).cast("long") * sign,
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.StringType()) for name in ("received", "sent", "balance")]))
def _joined(limbs: pd.Series) -> pd.DataFrame:
    rows = []
    for parts in limbs:
        received = sum(int(p["received"]) * 10 ** (LIMB_DIGITS * p["limb"]) for p in parts)
        sent = sum(int(p["sent"]) * 10 ** (LIMB_DIGITS * p["limb"]) for p in parts)
        rows.append([decimal_text(n) for n in (received, sent, received - sent)])
    return pd.DataFrame(rows, columns=["received", "sent", "balance"])


def account_totals(movements: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, account, received, sent, balance, movements, last_blockno`` from rows with ``from, to, amount, blockno``.

    ``amount`` is a whole number of any length as text.  Its limbs are summed
    apart, so partial sums are made before the shuffle even for an account with
    a large share of all rows, and each group ends with a few limbs.  A movement
    from an account to itself counts once, but in both sums.
    """
    sides = movements.select(
        *keys, "from", "to", "blockno", _limbs(F.col("amount")).alias("limbs"), F.explode(F.array_distinct(F.array("from", "to"))).alias("account")
    )
    each = sides.select(
        *keys, "account", "blockno", (F.col("to") == F.col("account")).alias("gets"), (F.col("from") == F.col("account")).alias("gives"),
        F.posexplode("limbs").alias("limb", "part"),
    )
    part = F.col("part").cast("decimal(19,0)")
    sums = each.groupBy(*keys, "account", "limb").agg(
        F.coalesce(F.sum(F.when(F.col("gets"), part)), F.lit(0)).cast("string").alias("received"),
        F.coalesce(F.sum(F.when(F.col("gives"), part)), F.lit(0)).cast("string").alias("sent"),
        F.count(F.lit(1)).alias("n"),
        F.max("blockno").alias("last_blockno"),
    )
    # Every amount has a lowest limb, so the rows of limb 0 are all the movements.
    totals = sums.groupBy(*keys, "account").agg(
        F.collect_list(F.struct("limb", "received", "sent")).alias("limbs"),
        F.max("n").alias("movements"),
        F.max("last_blockno").alias("last_blockno"),
    )
    return totals.withColumn("t", _joined("limbs")).select(*keys, "account", "t.*", "movements", "last_blockno")
