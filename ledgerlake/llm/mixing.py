"""Mixing sources to target weights, in blocks of words drawn by index.

The words of each source are laid end to end, in an order given by hashes, and cut into
blocks of fixed length.  Each output shard draws how many of its slots every source fills
from a multinomial distribution.  The slots of a source then take its blocks in the order
of a pseudorandom permutation, so any slot knows its block's index without a shuffle of
the blocks.  Joining blocks by index gives the documents that a slot holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 24
# Rows in one part of a source's running sum, and the fewest such parts.
PART_ROWS, LEAST_PARTS = 50_000, 64
SHARD_SLOTS, TASK_SLOTS = 4096, 30_000
CELLS = 1024


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with ``source_no``, from 0 in code-point order, and ``target``.

    A source without a name comes last.  The weights repeat if there are more sources than
    weights.  The targets add up to ``share`` of all words.  None is above ``most`` times its
    source's size; what is cut off there goes to the others by their weights.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    ranked = sources.withColumn("source_no", number).withColumn("weight", weight)
    limited = ranked.withColumn("limit", most * F.col("source_size"))
    # A source reaches its limit if the words last until every source has as much for its weight.
    everyone = Window.partitionBy()
    up_to = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, 0)
    total = share * F.sum("source_size").over(everyone)
    others = F.sum("weight").over(everyone) - F.sum("weight").over(up_to)
    needed = F.sum("limit").over(up_to) + F.col("limit") / F.col("weight") * others
    judged = limited.withColumn("total", total).withColumn("full", needed <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everyone)
    shared = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.try_divide(left, shared))
    return judged.select("source_no", "source", "source_size", target.cast("double").alias("target"))


def permuted(index: Column, count: Column, key: list[Column], rounds: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``count`` - 1 puts ``index``.

    In each round an index and its partner, which add up to the round's number, may change
    places.  A round undoes itself, so the rounds in reverse order give the inverse.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), count) - at, count)
        heads = F.pmod(F.xxhash64(F.greatest(at, partner), turn, *key), F.lit(2)) == 1
        return F.when(heads, partner).otherwise(at)

    return F.aggregate(rounds, index.cast("long"), swap)


def _with_slots(sources: DataFrame, block: int, seed: int) -> DataFrame:
    """``sources`` with how many slots each one fills, and what its last slot leaves out to meet the target."""
    backwards = F.sequence(F.lit(ROUNDS - 1), F.lit(0))
    tail_at = permuted(F.col("blocks") - 1, F.col("blocks"), [F.lit(seed), F.col("source_no"), F.col("passes")], backwards)
    short = F.col("blocks") * block - F.col("source_size")  # what the source's last block lacks
    return (
        sources.where("round(target) > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn("passes", F.expr("bigint(round(target)) div source_size"))
        .withColumn("rest", F.expr("bigint(round(target)) % source_size"))
        .withColumn("tail_at", tail_at)
        .withColumn("lacking", F.when(F.col("rest") > F.col("tail_at") * block, short).otherwise(F.lit(0)))
        .withColumn("last_slots", F.ceil((F.col("rest") + F.col("lacking")) / block))
        .withColumn("left_out", F.when(F.col("rest") > 0, F.col("last_slots") * block - F.col("lacking") - F.col("rest")).otherwise(F.lit(0)))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.when(F.col("rest") > 0, F.col("last_slots")).otherwise(F.lit(0)))
        .select("source_no", "source_size", "blocks", "slots", "left_out")
    )


def drawn_blocks(sources: DataFrame, block: int, seed: int) -> DataFrame:
    """``shard, slot, source_no, block, words``: which block each slot of each output shard holds, and how much of it.

    Each shard draws its counts by itself.  They are then scaled so that each source gets
    the number of slots that its target needs.
    """
    spark = sources.sparkSession
    plan = stored(_with_slots(sources, block, seed), "source-slots")
    total = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    shards = max(-(-total // SHARD_SLOTS), 1)

    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    ends = plan.select("source_no", (F.sum("slots").over(up_to) / total).alias("high"), (F.col("slots") / total).alias("part"))
    below = F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0))
    ranges = ends.withColumn("low", below)
    cells = ranges.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / float(1 << 53)
    draws = spark.range(total).select(F.expr(f"id div {SHARD_SLOTS}").alias("shard"), draw.alias("draw"))
    hit = (F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("high"))
    drawn = draws.withColumn("cell", F.floor(F.col("draw") * CELLS)).join(cells, "cell").where(hit).select("source_no", "shard")
    # One more draw for each source, or a rare one might never be drawn.
    sure = plan.select("source_no", F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(shards)).alias("shard"))
    counts = drawn.unionByName(sure).groupBy("source_no", "shard").agg(F.count("*").alias("n"))

    so_far = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    all_draws = F.sum("n").over(Window.partitionBy("source_no"))
    scaled = counts.select("*", F.sum("n").over(so_far).alias("seen"), all_draws.alias("draws")).join(plan, "source_no")
    first, last = (F.round(n * F.col("slots") / F.col("draws")).cast("long") for n in (F.col("seen") - F.col("n"), F.col("seen")))
    slots = scaled.withColumn("first", first).withColumn("last", last - 1).where("last >= first")
    # Few rows stand for many slots, so they are dealt out by the number of slots.
    slots = slots.repartition(total // TASK_SLOTS + 1, "source_no", "shard")
    numbered = slots.withColumn("nth", F.explode(F.sequence("first", "last")))

    key = [F.lit(seed), F.col("source_no"), F.expr("nth div blocks")]
    at = permuted(F.col("nth") % F.col("blocks"), F.col("blocks"), key, F.sequence(F.lit(0), F.lit(ROUNDS - 1)))
    found = numbered.withColumn("block", at)
    length = F.least(F.lit(block), F.col("source_size") - F.col("block") * block)
    words = length - F.when(F.col("nth") == F.col("slots") - 1, F.col("left_out")).otherwise(F.lit(0))
    in_shard = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "source_no", "nth"), "source_no", "nth")
    return found.select("shard", (F.row_number().over(in_shard) - 1).alias("slot"), "source_no", "block", words.alias("words"))


def place_documents(documents: DataFrame, seed: int) -> DataFrame:
    """``doc_id, source, size`` and ``start``: how many words of its source stand before each document.

    The order follows hashes of ids and texts, so it doesn't depend on how the table is split into files.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = stored(documents.select("doc_id", "source", size.alias("size"), order.alias("place")), "document-sizes")
    parts = max(LEAST_PARTS, rows.count() // PART_ROWS)
    dealt = rows.withColumn("part", F.pmod("place", F.lit(parts)))
    before = lambda *of: Window.partitionBy(*of).rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    offsets = sums.select(
        F.col("source").alias("of"), F.col("part").alias("of_part"),
        F.coalesce(F.sum("part_size").over(before("source").orderBy("part")), F.lit(0)).alias("offset"),
    )
    inside = F.coalesce(F.sum("size").over(before("source", "part").orderBy("place", "doc_id", "size")), F.lit(0))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))
    return dealt.withColumn("inside", inside).join(offsets, same).select(
        "doc_id", "source", "size", (F.col("offset") + F.col("inside")).alias("start")
    )


def mix_sources(
    documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2, block: int = 1024, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """Mix ``documents`` (doc_id, source, text) so that sources have ``share`` of all words, by ``weights``.

    The first result has a row for each document: ``doc_id, source_no, start, size, source_size``
    and ``target``, the words its source should have in the mixture.  The second one is the
    mixture: ``shard, slot, offset, source_no, start, doc_id, first_word, words`` say which words of which
    document stand where.  Both name a document by ``source_no`` and ``start``.

    Each source has its target's words exactly, rounded to whole ones.  No word is taken more than
    ``most`` times, rounded up.  The same rows give the same mixture.  Null texts are empty, and
    a null source is a source of its own.  Repeated rows count as often as they occur, and other columns play no part.
    """
    placed = stored(place_documents(documents.select("doc_id", "source", "text"), seed), "placed-documents")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(sizes, weights, share, most), "source-targets")
    named = sources.withColumnRenamed("source", "of")
    rows = placed.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")

    at = F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})"))
    pieces = rows.where("size > 0").select("doc_id", "source_no", "start", "size", at.alias("block"))
    joined = pieces.join(drawn_blocks(sources, block, seed), ["source_no", "block"])
    first = F.greatest(F.col("start"), F.col("block") * block)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("words"))
    mixture = joined.select(
        "shard", "slot", (first - F.col("block") * block).alias("offset"), "source_no", "start", "doc_id",
        (first - F.col("start")).alias("first_word"), (end - first).alias("words"),
    )
    return rows, mixture.where("words > 0")
