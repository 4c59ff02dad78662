"""URL filter: allow and block rules for hosts and paths, found by hashed expressions.

A rule names a host and the start of a path.  It fits that host and all hosts
below it.  Each URL is expanded into the expressions that a fitting rule can
have: every suffix of its host with every start of its path whose length some
rule has.  An equi-join on the first characters of their digests finds the
rules, so a large rule list is searched without comparing each URL with it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

PREFIX_HEX = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for null or where ``://`` is missing."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule
    (host and path together) wins; of equally long ones the one with the longer
    host, then ``block`` before ``allow``.  Without a rule, ``rule`` is null and
    the verdict is ``default``.  Every row of ``pages`` stays, repeated ones too;
    its columns named like the new ones are replaced.
    """
    known = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("known_rule"),
        F.col("verdict").alias("known_verdict"),
        F.length("host").alias("known_host"),
        F.sha2(F.concat("host", "path"), 256).alias("digest"),
    )
    known = known.withColumn("start", F.left("digest", F.lit(PREFIX_HEX)))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None]

    host, path = url_parts(F.col("url"))
    number = F.monotonically_increasing_id().alias("row_no")
    rows = stored(pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"), number), "urls")
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.array_compact(
        F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in sorted(lengths)])
    ).cast("array<string>")
    found = (
        rows.select("row_no", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
        .select("row_no", F.explode(F.transform("starts", lambda s: F.concat("suffix", s))).alias("expression"))
        .withColumn("full", F.sha2("expression", 256))
        .withColumn("start", F.left("full", F.lit(PREFIX_HEX)))
        .join(known, "start")
        .where(F.col("full") == F.col("digest"))
        .groupBy("row_no")
        .agg(
            F.max(
                F.struct(F.length("known_rule").alias("n"), "known_host", "known_verdict", "known_rule")
            ).alias("best")
        )
    )
    others = [F.col(f"row.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    verdict = F.coalesce("best.known_verdict", F.lit(default)).alias("verdict")
    return rows.join(found, "row_no", "left").select(
        *others, "host", "path", F.col("best.known_rule").alias("rule"), verdict
    )
