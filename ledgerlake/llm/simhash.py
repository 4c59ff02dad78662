"""Near-duplicate documents by SimHash, linked through partitions with unequal thresholds.

Two fingerprints that differ in at most ``d`` bits are found by the general
pigeonhole rule: split the bits into ``m`` parts and give part ``i`` a threshold
``t_i`` (-1 leaves it out) so that the thresholds add up to ``d - m + 1``.  Then
some part differs in at most ``t_i`` bits.  Each fingerprint takes the thresholds
that promise the fewest probes and candidates, from counts of part values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

BITS = 64
CHUNK = 1 << 16
COARSE = 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z and words end at ASCII white space.  A text with fewer words
    than ``shingle`` has one shingle of them all; without words the result is 0.
    A bit is set if more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in map(b" ".join, shingles)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def _part_values(prints: np.ndarray, parts: list[list[int]]) -> list[np.ndarray]:
    """The bits of each part, gathered into the low bits of a number."""
    one = np.uint64(1)
    return [
        sum(((prints >> np.uint64(bit)) & one) << np.uint64(i) for i, bit in enumerate(part)).astype(np.uint64)
        for part in parts
    ]


def _coarse(values: np.ndarray) -> np.ndarray:
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - COARSE)).astype(np.int64)


def group_bits(together: np.ndarray, count: float, parts: int) -> list[list[int]]:
    """Split the bits into equal parts that hold correlated bits together.

    ``together[i, j]`` is the number of fingerprints with both bits set.  Each part
    starts with the first free bit and takes the free bit most correlated with it.
    """
    share = np.diag(together) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(together / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, found = list(range(BITS)), []
    for i in range(parts):
        part = [free.pop(0)]
        while len(part) < BITS // parts + (i < BITS % parts):
            part.append(free.pop(int(np.argmax(tied[np.ix_(part, free)].sum(axis=0)))))
        found.append(part)
    return found


def allocate(costs: np.ndarray, total: int) -> np.ndarray:
    """The cheapest thresholds for each fingerprint, by dynamic programming over the parts.

    ``costs[i, t + 1]`` is an array: what part ``i`` costs each fingerprint at
    threshold ``t``, from -1 on.  The thresholds of all parts add up to ``total``.
    """
    parts, levels, rows = costs.shape
    budget = total + parts  # in levels, each threshold counted from -1
    best = np.full((budget + 1, rows), np.inf)
    best[0] = 0
    chosen = np.zeros((parts, budget + 1, rows), np.int8)
    for i in range(parts):
        after = np.full_like(best, np.inf)
        for b in range(budget + 1):
            for level in range(min(levels - 1, b) + 1):
                cost = best[b - level] + costs[i, level]
                better = cost < after[b]
                after[b][better] = cost[better]
                chosen[i, b][better] = level
        best = after
    result, left, row = np.zeros((parts, rows), np.int64), np.full(rows, budget), np.arange(rows)
    for i in reversed(range(parts)):
        result[i] = chosen[i, left, row]
        left = left - result[i]
    return result - 1


def _count_parts(count: int, max_bits: int) -> int:
    """How many parts promise the least work for so many distinct fingerprints."""

    def work(parts: int) -> float:
        extra, width = max_bits - parts + 1, BITS // parts
        limits = [extra // parts + (i < extra % parts) for i in range(parts)]
        return sum(comb(width, j) for t in limits for j in range(t + 1)) * (1 + count / 2.0**width)

    return min(range(2, max_bits + 2), key=work)


def linked_prints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of the distinct values of ``print`` at most ``max_bits`` apart."""
    count = prints.count()
    parts = _count_parts(count, max_bits)

    def overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["print"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"sums": [total.ravel()]})

    sums = prints.mapInPandas(overlaps, "sums array<double>").collect()
    groups = group_bits(sum(np.array(r.sums) for r in sums).reshape(BITS, BITS) if sums else np.zeros((BITS, BITS)), count, parts)

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, 1 << COARSE), np.int64)
        for batch in batches:
            for i, values in enumerate(_part_values(batch["print"].to_numpy(np.int64).view(np.uint64), groups)):
                total[i] += np.bincount(_coarse(values), minlength=1 << COARSE)
        yield pd.DataFrame({"counts": [total.astype("<u4").tobytes()]})

    # The driver adds up one table of fixed size at a time.
    sizes = np.zeros((parts, 1 << COARSE))
    for row in prints.mapInPandas(histogram, "counts binary").toLocalIterator():
        sizes += np.frombuffer(row.counts, "<u4").reshape(parts, -1)

    masks = {
        (i, t): np.array([sum(1 << b for b in c) for n in range(t + 1) for c in combinations(range(len(g)), n)], np.uint64)
        for i, g in enumerate(groups)
        for t in range(max_bits - parts + 2)
    }

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), CHUNK // 4):
                own = whole["print"].to_numpy(np.int64)[start : start + CHUNK // 4]
                values = _part_values(own.view(np.uint64), groups)
                costs = np.zeros((parts, max_bits - parts + 3, len(own)))
                for i, v in enumerate(values):
                    near = np.maximum(sizes[i][_coarse(v)] - sizes[i].mean(), 0)
                    for t in range(max_bits - parts + 2):
                        tries = len(masks[i, t])
                        costs[i, t + 1] = tries * (1 + count / 2.0 ** len(groups[i])) + near
                limits = allocate(costs, max_bits - parts + 1)
                for i, v in enumerate(values):
                    for t in np.unique(limits[i][limits[i] >= 0]):
                        at, tries = limits[i] == t, masks[i, int(t)]
                        keys = (v[at][:, None] ^ tries[None, :]).ravel().view(np.int64)
                        yield pd.DataFrame({"part": i, "key": keys, "a": np.repeat(own[at], len(tries))})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["print"].to_numpy(np.int64)
            for i, v in enumerate(_part_values(own.view(np.uint64), groups)):
                yield pd.DataFrame({"part": i, "key": v.view(np.int64), "b": own})

    probes = prints.mapInPandas(probe, "part int, key long, a long")
    indexed = prints.mapInPandas(index, "part int, key long, b long")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    pairs = probes.alias("p").join(
        indexed.alias("i"), (F.col("p.part") == F.col("i.part")) & (F.col("p.key") == F.col("i.key")) & near
    )
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links`` (a, b): the smallest node that it reaches.

    Each turn a node takes the smallest root of its neighbours, then the root of
    that root, so long chains shrink fast.  Every turn is written to shared storage.
    """
    edges = stored(links.union(links.select("b", "a")), "edges")
    roots = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "roots")
    while True:
        around = (
            edges.join(roots, edges.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        )
        lower = roots.join(around, "node").select("node", "root", F.least("root", "near").alias("low"))
        far = roots.select(F.col("node").alias("low"), F.col("root").alias("next"))
        turned = stored(
            lower.join(far, "low").select("node", F.least("low", "next").alias("root"), F.col("root").alias("was")),
            "roots",
        )
        roots = turned.select("node", "root")
        if turned.where("root != was").isEmpty():
            return roots


def simhash_groups(documents: DataFrame, id_column: str, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints link at ``max_bits`` or fewer differing bits, and ``component_id``
    is the smallest id in a row's connected group.  Equal fingerprints are one node, so
    thousands of copies cost no more than one.  Null and wordless texts have
    fingerprint 0 and link like others; a group whose ids are all null has a null id.
    """

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    rows = stored(documents.select(F.col(id_column).alias("id"), of_text("text").alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    roots = components(linked_prints(prints.select("print"), max_bits))
    grouped = prints.join(roots, prints.print == roots.node, "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root")
    )
    named = grouped.join(grouped.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return rows.join(named.select("print", "component_id"), "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``documents`` without near copies: the row with the smallest ``doc_id`` of each group stays.

    Of rows that share this id, or have none, one stays.  Columns stay as they are.
    The numbered rows are stored, so that both reads see the same numbers.
    """
    whole = documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no"))
    rows = stored(whole, "numbered")
    order = F.struct(F.col("row.doc_id").isNull().alias("none"), "row.doc_id", "row_no").alias("row_order")
    groups = simhash_groups(rows.select(order, "row.text"), "row_order", shingle, max_bits)
    kept = groups.where("row_order = component_id").select(F.col("row_order.row_no").alias("row_no"))
    return rows.join(kept, "row_no", "left_semi").select("row.*")
