"""As-of join: the latest state of a key at or before a given position.

Spark has no as-of join, and the textbook rewrite (union probes with states,
then ``last(..., ignorenulls)`` over a window partitioned by key) puts every
row of a hot key into one task.  Here the ordering axis is cut into ranges of
``range_width``:

1. Within a range, probes and states of one key share a window partition
   ``(key, range)``, whose size is bounded by the range width, not by the
   key's total history.
2. For probes whose range holds no earlier state, the answer is the last state
   of the nearest earlier range.  That comes from a summary with one row per
   ``(key, range)`` (the range's last state), carried forward by a window
   over the key; a key's summary has at most one row per range.

Probes are de-duplicated before any shuffle, so a key used by many rows at one
position costs one probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    probes: DataFrame,
    states: DataFrame,
    key: str,
    position: str,
    tiebreak: str,
    value: str,
    range_width: int,
    inclusive: bool = True,
) -> DataFrame:
    """Distinct ``(key, position)`` probes with ``value`` of the latest state.

    ``states`` has columns ``key``, ``position``, ``tiebreak`` and ``value``;
    the latest state of a key at a probe position ``p`` is the one with the
    greatest ``(position, tiebreak)`` among states with ``position <= p``
    (``< p`` when not ``inclusive``).  ``value`` is NULL when there is none;
    a state whose value is NULL still counts as a state (it is wrapped in a
    struct before the window, so ``ignorenulls`` cannot skip it).
    """
    width = F.lit(int(range_width))
    p = (
        probes.select(F.col(key).alias("_k"), F.col(position).alias("_p"))
        .where(F.col("_k").isNotNull() & F.col("_p").isNotNull())
        .distinct()
        .withColumn("_r", F.floor(F.col("_p") / width))
    )
    s = states.select(
        F.col(key).alias("_k"),
        F.col(position).alias("_p"),
        F.col(tiebreak).alias("_t"),
        F.struct(F.col(value).alias("v")).alias("_v"),
    ).withColumn("_r", F.floor(F.col("_p") / width))
    # Only probed keys matter: states of other keys never reach a window.  The
    # distinct probed keys are few next to the states (AQE broadcasts them
    # when they are measured small), so a small batch of probes does not
    # shuffle the whole history.
    s = s.join(p.select("_k").distinct(), "_k", "left_semi")

    # States sort before probes at an equal position when the join is inclusive.
    state_kind, probe_kind = (0, 1) if inclusive else (1, 0)
    typed_null = F.lit(None).cast(s.schema["_v"].dataType)
    within = (
        s.select("_k", "_r", "_p", F.lit(state_kind).alias("_kind"), "_t", "_v")
        .unionByName(
            p.select(
                "_k", "_r", "_p", F.lit(probe_kind).alias("_kind"), F.lit(None).cast(s.schema["_t"].dataType).alias("_t"), typed_null.alias("_v")
            )
        )
        .withColumn(
            "_in",
            F.last("_v", ignorenulls=True).over(
                Window.partitionBy("_k", "_r")
                .orderBy("_p", "_kind", "_t")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .where(F.col("_kind") == probe_kind)
        .select("_k", "_r", "_p", "_in")
    )

    summary = s.groupBy("_k", "_r").agg(F.max_by("_v", F.struct("_p", "_t")).alias("_v"))
    carry = (
        summary.select("_k", "_r", F.lit(1).alias("_kind"), "_v")
        .unionByName(p.select("_k", "_r").distinct().select("_k", "_r", F.lit(0).alias("_kind"), typed_null.alias("_v")))
        .withColumn(
            "_carry",
            F.last("_v", ignorenulls=True).over(
                Window.partitionBy("_k").orderBy("_r", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .where(F.col("_kind") == 0)
        .select("_k", "_r", "_carry")
    )

    return (
        within.join(carry, ["_k", "_r"], "left")
        .select(
            F.col("_k").alias(key),
            F.col("_p").alias(position),
            F.coalesce("_in", "_carry").alias("_found"),
        )
    )
