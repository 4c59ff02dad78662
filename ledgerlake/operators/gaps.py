"""Missing heights of the block table: gap ranges and a completeness report.

Gaps are found from the sorted distinct heights without a global sort: each
height range bucket finds the gaps between its own consecutive heights (a
window partitioned by bucket), and a summary with one row per bucket (its
lowest and highest height) gives the gaps that cross bucket edges.  No gap is
ever expanded into one row per missing height.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Heights per bucket of the gap scan.
DEFAULT_GAP_BUCKET = 100_000

# Reference SQL over the exported ``blocks`` table (from = 0): the gap ranges
# between consecutive distinct heights, as a plain ordered scan states them.
HEIGHT_GAPS_SQL = """
WITH heights AS (
    SELECT DISTINCT header.block_no AS h FROM blocks WHERE header.block_no >= 0
), ordered AS (
    SELECT h, COALESCE(LAG(h) OVER (ORDER BY h), -1) AS prev FROM heights
)
SELECT prev + 1 AS gap_from, h - 1 AS gap_to, h - 1 - prev AS missing
FROM ordered
WHERE h > prev + 1
"""

# Reference SQL over ``blocks`` (from = 0): tip, checked, indexed, missing,
# gaps and complete, with two blocks at one height counted once.
COMPLETENESS_SQL = """
WITH heights AS (
    SELECT DISTINCT header.block_no AS h FROM blocks WHERE header.block_no >= 0
), ordered AS (
    SELECT h, COALESCE(LAG(h) OVER (ORDER BY h), -1) AS prev FROM heights
), totals AS (
    SELECT MAX(h) AS tip, COUNT(*) AS indexed, COUNT(*) FILTER (WHERE h > prev + 1) AS gaps FROM ordered
)
SELECT tip, tip + 1 AS checked, indexed, tip + 1 - indexed AS missing, gaps, tip + 1 - indexed = 0 AS complete
FROM totals
"""


def height_gaps(heights: DataFrame, start: int = 0, bucket: int = DEFAULT_GAP_BUCKET) -> DataFrame:
    """Gap ranges over the distinct heights ``h >= start`` in column ``h``.

    With ``prev`` starting at ``start - 1``, each height ``h > prev + 1``
    gives the gap ``[prev + 1, h - 1]``; nothing above the highest height is
    a gap.  Columns: gap_from, gap_to, missing.
    """
    hs = heights.select("h").where(F.col("h") >= F.lit(start)).distinct()
    hs = hs.withColumn("b", F.floor(F.col("h") / F.lit(bucket)))
    inner = (
        hs.withColumn("prev", F.lag("h").over(Window.partitionBy("b").orderBy("h")))
        .where(F.col("prev").isNotNull() & (F.col("h") > F.col("prev") + 1))
        .select((F.col("prev") + 1).alias("gap_from"), (F.col("h") - 1).alias("gap_to"))
    )
    # One row per non-empty bucket; a window over it is bounded by the bucket count.
    summary = hs.groupBy("b").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    edges = (
        summary.withColumn("prev", F.lag("hi").over(Window.orderBy("b")))
        .withColumn("prev", F.coalesce(F.col("prev"), F.lit(start - 1)))
        .where(F.col("lo") > F.col("prev") + 1)
        .select((F.col("prev") + 1).alias("gap_from"), (F.col("lo") - 1).alias("gap_to"))
    )
    gaps = inner.unionByName(edges)
    return gaps.withColumn("missing", F.col("gap_to") - F.col("gap_from") + 1)


def completeness(heights: DataFrame, start: int = 0, bucket: int = DEFAULT_GAP_BUCKET) -> DataFrame:
    """One row: tip, checked, indexed, missing, gaps, complete.

    Two blocks at one height count once.  An empty table has tip NULL,
    nothing checked and is reported complete.
    """
    hs = heights.select("h").where(F.col("h") >= F.lit(start)).distinct()
    gap_rows = height_gaps(heights, start, bucket).select(F.lit(None).cast("long").alias("h"), F.lit(1).alias("gap"))
    stats = hs.select("h", F.lit(None).cast("int").alias("gap")).unionByName(gap_rows).agg(
        F.max("h").alias("tip"), F.count("h").alias("indexed"), F.count("gap").alias("gaps")
    )
    checked = F.coalesce(F.col("tip") - F.lit(start) + 1, F.lit(0)).cast("long")
    return stats.select(
        F.col("tip").cast("long").alias("tip"),
        checked.alias("checked"),
        F.col("indexed").cast("long").alias("indexed"),
        (checked - F.col("indexed")).cast("long").alias("missing"),
        F.col("gaps").cast("long").alias("gaps"),
        (checked - F.col("indexed") == 0).alias("complete"),
    )
