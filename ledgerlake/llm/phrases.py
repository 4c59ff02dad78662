"""Phrase mining: word sequences that occur together more often than their parts suggest.

Each task counts the phrases of its texts in a shallow trie over word ids.  Its leaves are
containers, hash tables of all phrases that begin in a range of words.  A container that grows
too large bursts at a word in its middle.  When the trie is full, its subtrees leave as
sorted runs.  Runs whose phrases begin alike meet in one task, which merges them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

# Letters in lower case, and every character that ends a piece as a line feed.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans((ascii_uppercase + PIECE_ENDS).encode(), ascii_lowercase.encode() + b"\n" * len(PIECE_ENDS))
BURST, FULL = 1 << 16, 600_000
WAITING = 1 << 17
# Bytes of text whose phrases are merged in one task.
PART_BYTES = 8_000_000
SALTS = 64


class PhraseTrie:
    """Counts of word sequences, kept at the longest one from each word on.

    A phrase is a number: its word ids, the first one in the highest bits.  So the phrases
    below a node of the trie are a range of numbers, and ``starts`` has where each container's
    range begins.
    """

    def __init__(self, longest: int):
        self.longest, self.bits = longest, 63 // longest
        self.ids: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        self.starts, self.containers = [0], [Counter()]
        self.waiting: list[int] = []

    def add(self, words: list[bytes]) -> None:
        """Count all phrases of a piece.  Words that only follow on a part of a long piece have negative ids."""
        after = self.longest - 1
        for i in range(0, len(words), WAITING):
            ids = [*map(self.ids.__getitem__, words[i : i + WAITING + after])]
            self.waiting += ids[:WAITING] + [-x for x in ids[WAITING:]] + [0] * after

    def count(self) -> None:
        """Deal the waiting phrases to their containers."""
        ids, self.waiting = np.array(self.waiting, np.int64), []
        starts, ids = np.flatnonzero(ids > 0), np.abs(ids)
        phrases = ids[starts]
        for i in range(1, self.longest):
            phrases = phrases << self.bits | ids[starts + i]
        phrases.sort()
        parts = np.split(phrases, np.searchsorted(phrases, self.starts[1:]))
        for container, part in zip(self.containers, parts):
            container.update(part.tolist())
        for i in reversed(range(len(self.containers))):
            if len(self.containers[i]) > BURST:
                self._burst(i)

    def _burst(self, i: int) -> None:
        """Cut a container before the word in its middle: the first one, or a later one if all begin alike."""
        whole = self.containers[i]
        phrases = np.sort(np.fromiter(whole, np.int64, len(whole)))
        for bits in range(self.bits * (self.longest - 1), -1, -self.bits):
            start = int(phrases[len(phrases) // 2]) >> bits << bits
            if start > phrases[0]:
                break
        self.starts.insert(i + 1, start)
        self.containers[i : i + 1] = [Counter({k: n for k, n in whole.items() if (k >= start) == up}) for up in (False, True)]

    def size(self) -> int:
        return sum(map(len, self.containers))

    def full(self) -> bool:
        """Whether it has too many phrases, or soon more words than ids."""
        return self.size() > FULL or len(self.ids) > (1 << self.bits) - 3 * WAITING

    def runs(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Hash, phrase and count of all phrases of each length in each container, in the order of their words.

        The empty phrase comes first and has the number of all words.
        """
        total = sum(sum(container.values()) for container in self.containers)
        yield np.zeros(1, np.uint64), pa.array([b""], pa.binary()), np.array([total])
        names = pa.array([b"", *self.ids], pa.binary())
        order = pc.sort_indices(names).to_numpy()
        names, rank = names.take(pa.array(order)), np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        hashes = np.array([crc32(name) for name in names.to_pylist()], np.uint64)
        low = (1 << self.bits) - 1
        for container in self.containers:
            ids = np.fromiter(container, np.int64, len(container))
            ranked = sum(rank[ids >> shift & low] << shift for shift in range(0, self.bits * self.longest, self.bits))
            order = np.argsort(ranked)
            ranked, times = ranked[order], np.fromiter(container.values(), np.int64, len(container))[order]
            for length in range(1, self.longest + 1) if len(ranked) else ():
                starts = ranked >> self.bits * (self.longest - length)
                first = np.flatnonzero(np.diff(starts, prepend=-1))
                sums, found = np.add.reduceat(times, first), starts[first]
                whole = found & low > 0  # else the piece ended before
                words = [found[whole] >> self.bits * i & low for i in reversed(range(length))]
                mixed = np.zeros(whole.sum(), np.uint64)
                for word in words:
                    mixed = (mixed ^ hashes[word]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(32)
                yield mixed, pc.binary_join_element_wise(*(names.take(pa.array(w)) for w in words), b" "), sums[whole]


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _spilled(lang: str, trie: PhraseTrie, parts: np.uint64) -> Iterator[pa.RecordBatch]:
    """``lang, part, run`` for each part that the trie has phrases of."""
    trie.count()
    found = [*trie.runs()]
    part = np.concatenate([hashes for hashes, _, _ in found]) % parts
    order = np.argsort(part, kind="stable")
    phrases, times = pa.chunked_array([x for _, x, _ in found]), np.concatenate([x for _, _, x in found])
    run = pa.table({"phrase": phrases, "n": times}).take(pa.array(order))
    starts = np.flatnonzero(np.diff(part[order], prepend=parts))
    for start, end in zip(starts, [*starts[1:], len(order)]):
        yield pa.RecordBatch.from_pydict(
            {"lang": [lang], "part": [int(part[order[start]])], "run": [_packed(run.slice(start, end - start))]}
        )


def counted_runs(batches: Iterator[pa.RecordBatch], longest: int, parts: np.uint64) -> Iterator[pa.RecordBatch]:
    """Count the phrases of texts (lang, text), and give them as runs for each language and part whenever the tries are full."""
    tries: defaultdict[str, PhraseTrie] = defaultdict(lambda: PhraseTrie(longest))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            trie = tries[lang]
            for piece in text.as_buffer().to_pybytes().translate(PLAIN).split(b"\n"):
                trie.add(piece.split())
                if len(trie.waiting) > WAITING:
                    trie.count()
                    if trie.full() or sum(t.size() for t in tries.values()) > FULL:
                        for each in tries.items():
                            yield from _spilled(*each, parts)
                        tries.clear()
                        trie = tries[lang]
    for each in tries.items():
        yield from _spilled(*each, parts)


def phrase_counts(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, a``: how often each phrase of up to ``longest`` words occurs, if at least ``least`` times.

    The words of a phrase are joined by spaces; the empty phrase counts all words.  Runs are dealt out by hashes of all words of
    a phrase, not only the first ones, so a very common beginning doesn't fill one task.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = np.uint64(size // PART_BYTES + 1)

    def merge(runs: pa.Table) -> pa.Table:
        phrases = pa.concat_tables(pa.ipc.open_stream(run.as_buffer()).read_all() for run in runs["run"])
        merged = phrases.group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        merged = merged.filter(pc.field("n_sum") >= least)
        lang = pa.array([runs["lang"][0].as_py()] * len(merged), pa.string())
        return pa.table({"lang": lang, "phrase": merged["phrase"].cast(pa.string()), "a": merged["n_sum"]})

    runs = texts.mapInArrow(lambda batches: counted_runs(batches, longest, parts), "lang string, part long, run binary")
    return runs.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, a long")


def cohesion(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each phrase of several words at its weakest cut.

    A cut leaves a first part that occurs ``l`` times and a rest that occurs ``r`` times; its
    score is the whole part of a million times a * a / (l * r).  Of equal cuts the first one counts.
    """
    words = F.split("phrase", " ")
    cuts = counts.withColumn("words", words).where("size(words) > 1")
    cuts = cuts.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("array_join(slice(words, 1, cut), ' ')"))
    cuts = cuts.withColumn("rest", F.expr("array_join(slice(words, cut + 1, size(words)), ' ')")).drop("words")
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    whole = "cast({} as decimal(19, 0))"
    above, below = f"1000000bd * ({whole.format('a')} * {whole.format('a')})", f"{whole.format('l')} * {whole.format('r')}"
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", F.expr(f"({above}) div ({below})"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("at")
    return scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "at.l", "at.r", "at.score")


def mine_phrases(
    documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by how well they hold together.

    ``documents`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  A phrase of 2 to ``longest`` words
    never crosses punctuation or a line's end, and A-Z count as a-z.  It occurs ``a`` times, at least
    ``least``; ``l`` and ``r`` are as in ``cohesion``, and ``n`` is the number of words of its language.  A phrase goes if
    a longer one that contains it has at least ``covered`` percent of its count.  Ties: the more frequent phrase,
    then the first in byte order.  Repeated rows count as often as they occur.
    """
    counts = stored(phrase_counts(documents, longest, least), "phrase-counts")
    scored = stored(cohesion(counts), "phrase-scores")
    starts = "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    longer = scored.withColumn("words", F.split("phrase", " ")).where("size(words) > 2")
    inner = longer.select("lang", F.explode(F.expr(starts)).alias("phrase"), F.col("a").alias("longer"))
    around = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered} * a"))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First within parts of a language, so that no task ranks all its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    some = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
