"""Approximate nearest neighbours by inner product: stable projections in kd-trees.

Each vector gets one more component, so that the largest inner product becomes
the smallest distance, and is projected to a few Gaussian (2-stable) dimensions.
There, squared distances are the true ones times a chi-square variable.  Vectors
are dealt to blocks by the top splits of a kd-tree, and each block goes on
splitting.  A search takes leaves by projected distance, computes true products,
and stops when the chi-square test says that nothing nearer is left to find.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

DIMENSIONS = 8
BLOCK, LEAF, QUERIES, SAMPLE = 32_768, 128, 4_096, 50_000
FOUND = "query_id long, vec_id long, score double, distance double"


def chi_square_share(x: float, dimensions: int = DIMENSIONS) -> float:
    """The share of a chi-square distribution below ``x``, for an even number of dimensions."""
    half = x / 2
    return 1 - exp(-min(half, 700)) * sum(half**i / factorial(i) for i in range(dimensions // 2))


def chi_square_limit(share: float, dimensions: int = DIMENSIONS) -> float:
    """The value that ``share`` of a chi-square distribution stays below."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, dimensions) < share else (low, middle)
    return high


def projection(width: int) -> np.ndarray:
    return np.random.default_rng(20).normal(size=(width + 1, DIMENSIONS))


def project(vectors: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    """Projected vectors with their last component: what ``longest`` (squared) has over them, 0 for queries."""
    rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) @ projection(vectors.shape[1])


def split(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of the kd-tree's leaves: the widest dimension is halved until at most ``most`` are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        along = points[rows, np.argmax(np.ptp(points[rows], axis=0))]
        order = np.argpartition(along, len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def top_splits(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Dimension and median of each inner node of a full tree of ``depth`` levels, root first."""
    nodes, level = [], [points]
    for _ in range(depth):
        below = []
        for part in level:
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            middle = float(np.median(part[:, axis])) if len(part) else 0.0
            nodes.append((axis, middle))
            below += [part[part[:, axis] < middle], part[part[:, axis] >= middle]]
        level = below
    return nodes


def cell(points: np.ndarray, nodes: list[tuple[int, float]], depth: int) -> np.ndarray:
    """The leaf of the top tree that each point falls into."""
    at = np.zeros(len(points), np.int64)
    if nodes:
        axes, middles = np.array([n[0] for n in nodes]), np.array([n[1] for n in nodes])
        for _ in range(depth):
            at = 2 * at + 1 + (points[np.arange(len(points)), axes[at]] >= middles[at])
    return at


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box, 0 inside."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        along = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - along, along - high[:, axis]), 0) ** 2
    return total


def search_block(
    index: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, longest: float, k: int, sure: float
) -> Iterator[tuple[int, int, float, float]]:
    """The best ``k`` of a block for each query, as (query, vector, product, squared distance).

    ``bounds`` has the squared distance of the ``k``-th neighbour that each query already has.
    Leaves are opened by projected distance.  A vector's product is worked out only if the test
    leaves it a chance, by its own projected distance, to be nearer than the ``k``-th so far.
    """
    vectors, starts, copies, edges = index["vectors"].astype(float), index["starts"], index["copies"], index["edges"]
    flat, limit = project(vectors, longest), chi_square_limit(sure)
    lengths, leaf = (flat**2).sum(axis=1), np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for own, query, bound in zip(ids.tolist(), queries, bounds):
        place = project(query[None], longest, query=True)
        boxes, norm = box_distance(place, index["low"], index["high"])[0], float(query @ query)
        apart = lengths - 2 * (flat @ place[0]) + float(place[0] @ place[0])
        order = np.argsort(boxes)
        turn = np.empty(len(order), np.int64)
        turn[order] = np.arange(len(order))
        turn = turn[leaf]
        rows, products, done = np.zeros(0, np.int64), np.zeros(0), 0
        while done < len(order) and boxes[order[done]] <= limit * bound:
            upto = done + max(2, 3 * done)
            new = np.flatnonzero((turn >= done) & (turn < upto) & (apart <= limit * bound + 1e-9 * longest))
            done = upto
            rows, products = np.append(rows, new), np.append(products, vectors[new] @ query)
            if len(rows) > k + 1:
                best = np.argpartition(-products, k)[: k + 1]
                last = products[best].min()
                keep = products >= last
                rows, products = rows[keep], products[keep]
                bound = min(bound, max(longest + norm - 2 * last, 0))
        found = [
            (-float(p), int(c)) for r, p in zip(rows, products) for c in copies[edges[r] : edges[r + 1]] if c != own
        ]
        for product, vec_id in sorted(found)[:k]:
            yield own, vec_id, -product, max(longest + norm + 2 * product, 0)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, sure: float = 0.95, id_column: str = "vec_id", column: str = "embedding",
    block: int = BLOCK,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query row, nearest first.

    ``score`` is the exact inner product.  Ties go to the smaller id.  Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do those of another
    length than most.  A true neighbour is found with a probability of at least ``sure``.  Rows with equal id and vector count once.  Of equal vectors only
    the ``k + 1`` smallest ids are indexed: no query can return more of them.
    The top splits are fitted to a sample of ``SAMPLE`` rows; every row is indexed.
    """
    good = f"{column} is not null and {id_column} is not null and exists({column}, x -> x != 0) and forall({column}, x -> x is not null and abs(x) < double('infinity'))"
    rows = vectors.where(good).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(column).cast("array<float>").alias("vector")
    )
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = stored(
        rows.distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "vectors",
    )
    norm = F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * double(x))")
    lengths = points.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    width, count, longest = lengths.orderBy(F.desc("n"), "width").first() or (0, 0, 0.0)
    points, rows = (df.where(F.size("vector") == width) for df in (points, rows))
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / block))))
    sample = points.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) <= int((1 << 30) * min(1, SAMPLE / max(count, 1))))
    nodes: list[tuple[int, float]] = []
    if depth:
        seen = np.array([r.vector for r in sample.select("vector").toLocalIterator()], float)
        nodes = top_splits(project(seen, longest), depth)

    @F.pandas_udf("long")
    def cell_of(batch: pd.Series) -> pd.Series:
        return pd.Series(cell(project(np.stack(batch.to_numpy()).astype(float), longest), nodes, depth))

    dealt = stored(points.withColumn("cell", cell_of("vector")), "cells")
    # A cell that the sample misjudged is cut by hash, so that no block grows without bound.
    cuts = dealt.groupBy("cell").agg(F.ceil(F.count("*") / (2 * block)).alias("cuts"))
    dealt = dealt.join(F.broadcast(cuts), "cell").withColumn("cut", F.pmod(F.xxhash64("vector"), F.col("cuts")))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(part["vector"].to_numpy())
        flat = project(matrix.astype(float), longest)
        leaves = split(flat, LEAF)
        order = np.concatenate(leaves)
        ids = [part["ids"].iloc[i] for i in order]
        packed = io.BytesIO()
        np.savez(
            packed, vectors=matrix[order], copies=np.concatenate(ids), edges=np.cumsum([0, *map(len, ids)]),
            starts=np.cumsum([0, *map(len, leaves)]),
            low=np.array([flat[x].min(axis=0) for x in leaves]), high=np.array([flat[x].max(axis=0) for x in leaves]),
        )
        place = int(part["cell"].iloc[0]) * 1_000_000 + int(part["cut"].iloc[0])
        return pd.DataFrame(
            {"block": [place], "low": [flat.min(axis=0)], "high": [flat.max(axis=0)], "tree": [packed.getvalue()]}
        )

    index = stored(
        dealt.groupBy("cell", "cut").applyInPandas(build, "block long, low array<double>, high array<double>, tree binary"),
        "index",
    )
    boxes = index.select("block", "low", "high").orderBy("block").collect()
    blocks = np.array([b.block for b in boxes])
    low, high = (np.array([b[i] for b in boxes]).reshape(len(boxes), DIMENSIONS) for i in (1, 2))
    asked = stored(rows.where(is_query).distinct().withColumnsRenamed({"vec_id": "query_id"}), "queries")
    limit = chi_square_limit(sure)

    def visit(queries: DataFrame, home: bool) -> DataFrame:
        """Search the nearest block of each query, or all others that the test doesn't rule out."""

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (b.iloc[i : i + 1024] for b in batches for i in range(0, len(b), 1024)):
                if not len(blocks):
                    continue
                flat = project(np.stack(batch["vector"].to_numpy()).astype(float), longest, query=True)
                apart = box_distance(flat, low, high)
                closest = np.zeros(apart.shape, bool)
                closest[np.arange(len(apart)), apart.argmin(axis=1)] = True
                if not home:
                    closest = ~closest & (apart <= limit * batch["bound"].to_numpy(float)[:, None])
                query, block = np.nonzero(closest)
                yield batch.iloc[query].assign(block=blocks[block])

        routed = queries.mapInPandas(route, "query_id long, vector array<float>, bound double, block long")
        routed = stored(routed, "routes")
        # A block is sent once for about every QUERIES queries that visit it.
        chunks = routed.groupBy("block").agg(F.ceil(F.count("*") / QUERIES).alias("chunks"))
        routed = routed.join(F.broadcast(chunks), "block").withColumn("chunk", F.pmod(F.xxhash64("query_id"), "chunks"))
        visits = routed.select(F.col("block").alias("to"), F.col("chunk").alias("part")).distinct()
        needed = index.select("block", "tree").join(visits, F.col("block") == F.col("to"))

        def look(trees: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            names = [c.split()[0] for c in FOUND.split(", ")]
            if trees.empty or asking.empty:
                return pd.DataFrame(columns=names)
            with np.load(io.BytesIO(trees["tree"].iloc[0])) as tree:
                queries = np.stack(asking["vector"].to_numpy()).astype(float)
                bounds = asking["bound"].to_numpy(float)
                found = search_block(dict(tree), asking["query_id"].to_numpy(), queries, bounds, longest, k, sure)
                return pd.DataFrame(list(found), columns=names)

        return needed.groupBy("to", "part").cogroup(routed.groupBy("block", "chunk")).applyInPandas(look, FOUND)

    first = stored(visit(asked.withColumn("bound", F.lit(float("inf"))), home=True), "nearest-block")
    bound = F.when(F.count("*") >= k, F.max("distance")).otherwise(float("inf"))
    bounds = first.groupBy("query_id").agg(bound.alias("bound"))
    known = asked.join(bounds, "query_id", "left").select(
        "query_id", "vector", F.coalesce("bound", F.lit(float("inf"))).alias("bound")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = first.union(visit(known, home=False)).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
