"""Benchmark decontamination: document windows that repeat an evaluation item.

A window has as many words as the item it is held against.  Windows and items get
SimHash fingerprints of their five-word shingles.  Fingerprints within the radius
agree in at least one of five blocks up to a few bits, so an equi-join on blocks
finds them all, and the exact similarity of the weighted shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import small_or_not, stored, text_key

SHINGLE = 5
# First bit and width of each block of a fingerprint.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]


def text_words(text: Column) -> Column:
    """The words of a text: runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: str) -> Column:
    """A hash for each run of five words; none for shorter arrays."""
    return F.expr(
        f"if(size({words}) < {SHINGLE}, array(), transform(sequence(1, size({words}) - {SHINGLE - 1}),"
        f" i -> xxhash64(slice({words}, i, {SHINGLE}))))"
    )


def simhash(grams: str) -> Column:
    """The 64 bits that more than half of the hashes in ``grams`` have."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> if(2 * aggregate({grams}, 0, (n, g) ->"
        f" n + cast(shiftrightunsigned(g, b) & 1 as int)) > size({grams}), bits | shiftleft(1L, b), bits))"
    )


def _blocks(fingerprint: str, flips: int) -> Column:
    """(block, value) keys of a fingerprint, with up to ``flips`` bits of each value changed."""
    keys = [
        f"transform(filter(sequence(0L, {(1 << width) - 1}L), m -> bit_count(m) <= {flips}), m ->"
        f" struct({i} as block, (shiftrightunsigned({fingerprint}, {first}) & {(1 << width) - 1}L) ^ m as value))"
        for i, (first, width) in enumerate(BLOCKS)
    ]
    return F.explode(F.expr(f"concat({', '.join(keys)})"))


def similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two shingle arrays; a shingle weighs as often as it stands there."""
    shared = (
        f"aggregate(array_intersect({a}, {b}), 0, (s, g) -> s +"
        f" least(size(filter({a}, x -> x = g)), size(filter({b}, x -> x = g))))"
    )
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def window_starts(least: float) -> Column:
    """First shingles of the windows of ``m`` shingles that may be ``least`` similar to an item of that length.

    ``spots`` has the places, in order, of the text's shingles that stand anywhere in such an
    item, and ``n`` is how many shingles the text has.  Similarity ``least`` takes a share
    2 * least / (1 + least) of a whole window; one that reaches over an end of the text has
    fewer shingles and needs ``least`` of the item's.  Each window is found from the first
    spot in it, so none comes twice.
    """
    whole, cut = f"ceil({2 * least / (1 + least)!r}D * m - 1e-9)", f"ceil({least!r}D * m - 1e-9)"
    first = f"greatest(if(i = 0, 1 - m, get(spots, i - 1) + 1), get(spots, int(i + {cut} - 1)) - m + 1)"
    enough = f"get(spots, int(i + if(w >= 0 and w + m <= n, {whole}, {cut}) - 1)) < w + m"
    return F.expr(
        f"flatten(transform(slice(spots, 1, int(greatest(size(spots) - {cut} + 1, 0))), (spot, i) ->"
        f" if({first} <= spot, filter(sequence(int({first}), spot), w -> {enough}), array())))"
    )


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, least: float = 0.8, radius: int = 19
) -> DataFrame:
    """``key`` (of the text), ``item_id``, ``first_word`` and ``similarity`` of each repeated item.

    All windows of an item's length are held against it, whatever the order of their
    words.  Only those with too few of the items' shingles to reach ``least`` get no
    fingerprint.  Where the text starts or ends within a window, the window is as much
    shorter.  Of windows that start within half an item's length of the next one, the most
    similar is returned, and of equals the first.  Items of fewer than five words have no
    shingle and match nothing, nor do null and short texts.  Equal texts are examined
    once.  At similarity 0.8 two fingerprints differ in about 10 bits; the default
    ``radius`` leaves room for chance.
    """
    items = stored(
        benchmark.select("item_id", text_words(F.col("text")).alias("words"))
        .where(F.size("words") >= SHINGLE)
        .select((F.size("words") - (SHINGLE - 1)).alias("m"), "item_id", shingles("words").alias("item_grams"))
        .withColumn("item_no", F.monotonically_increasing_id()),
        "items",
    )
    item_grams = stored(items.select("m", F.explode("item_grams").alias("gram")).distinct(), "item-shingles")
    rows = documents.select(text_key(F.col("text")).alias("key"), text_words(F.col("text")).alias("words"))
    spots = (
        rows.select("key", F.size("words").alias("n_words"), F.posexplode(shingles("words")).alias("at", "gram"))
        .join(small_or_not(item_grams), "gram")
        .groupBy("key", "m")
        .agg((F.max("n_words") - (SHINGLE - 1)).alias("n"), F.array_sort(F.collect_set("at")).alias("spots"))
    )
    starts = stored(
        spots.select("key", "m", window_starts(least).alias("starts")).where(F.size("starts") > 0), "starts"
    )
    texts = (
        documents.select("text", text_key(F.col("text")).alias("key"))
        .join(small_or_not(starts.select("key").distinct()), "key", "left_semi")
        .groupBy("key")
        .agg(F.any_value("text").alias("text"))
    )
    windows = (
        texts.select("key", text_words(F.col("text")).alias("words"))
        .select("key", shingles("words").alias("grams"))
        .join(starts, "key")
        .select("key", "m", "grams", F.explode("starts").alias("start"))
        .select(
            "key",
            "m",
            F.greatest("start", F.lit(0)).alias("first_word"),
            F.expr("slice(grams, greatest(start, 0) + 1, m + least(start, 0))").alias("window"),
        )
    )
    printed = stored(windows.withColumn("print", simhash("window")), "windows")
    wanted = items.select("item_no", "m", simhash("item_grams").alias("item_print"))
    keys = wanted.select("*", _blocks("item_print", radius // len(BLOCKS)).alias("part"))
    near = printed.select("*", _blocks("print", 0).alias("part")).join(keys, ["m", "part"])
    alike = (
        near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .drop("part")
        .distinct()
        .join(items.select("item_no", "item_id", "item_grams"), "item_no")
        .withColumn("similarity", similarity("window", "item_grams"))
        .where(F.col("similarity") >= least)
    )
    in_order = Window.partitionBy("key", "item_no").orderBy("first_word")
    apart = F.col("first_word") - F.lag("first_word").over(in_order) > F.col("m") / 2
    best = F.max_by(F.struct("first_word", "similarity"), F.struct("similarity", -F.col("first_word")))
    return (
        alike.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("place", F.sum("apart").over(in_order))
        .groupBy("key", "item_no", "item_id", "place")
        .agg(best.alias("best"))
        .select("key", "item_id", "best.*")
        .distinct()
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item; all columns stay."""
    found = stored(find_benchmark_passages(documents, benchmark).select("key").distinct(), "leaks")
    rows = documents.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    return rows.join(small_or_not(found), "key", "left_anti").select("row.*")
