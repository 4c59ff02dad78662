"""Spelling variants: words one edit apart, found through a reduced alphabet.

Letters are hashed to a few symbols, so a word has few possible edits once it is reduced.
Every edit of every reduced word is looked up among the reduced words of the vocabulary,
and the words behind each hit are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

LETTERS = r"A-Za-zÀ-ÿ"
BASE = 0x9E3779B97F4A7C15 | 1
# Words from this length on share an alphabet, and at most so many edits are made at once.
LONG, EDITS = 48, 1 << 21
MOST_SYMBOLS = 32


def words_of(documents: DataFrame, shortest: int = 7) -> DataFrame:
    """``word`` for each maximal run of at least ``shortest`` letters, with A-Z in lower case, and its ``doc_id``."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1)))
    found = documents.select("doc_id", runs.alias("word"))
    return found.withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def alphabet_sizes(counts: dict[int, int]) -> np.ndarray:
    """For each length of word, how many symbols promise the fewest edits and false hits, given the words of each length."""
    sizes = np.full(LONG + 1, 2)
    symbols = np.arange(2, MOST_SYMBOLS + 1)
    for length, words in counts.items():
        # Letters are not equally common, so some reduced words have several times the mean.
        sizes[length] = symbols[np.argmin(symbols * (1 + 8 * words / symbols.astype(float) ** length))]
    return sizes


def _powers(n: int) -> np.ndarray:
    found = np.full(n, BASE, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def reduced(letters: np.ndarray, symbols: int) -> np.ndarray:
    """Code points hashed to 1 to ``symbols``."""
    mixed = letters.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def reduced_edits(letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of one length, one in each row: the hash of each reduced word, and rows and hashes of its edits.

    Two reduced words meet once: a symbol is only replaced by a later one, and instead of
    adding a symbol to the shorter word, one is taken from the longer.  The word itself is among the edits.
    """
    length = letters.shape[1]
    symbols = int(sizes[min(length, LONG)])
    powers, codes = _powers(length + 1), reduced(letters, symbols)
    own = (codes * powers[:length]).sum(axis=1, dtype=np.uint64)
    rows, edits = [np.arange(len(own))], [own]
    for up in range(1, symbols):
        row, at = np.nonzero(codes + np.uint64(up) <= symbols)
        rows.append(row)
        edits.append(own[row] + np.uint64(up) * powers[at])
    # Words that are one letter shorter may be reduced to another number of symbols.
    codes = reduced(letters, int(sizes[min(length - 1, LONG)]))
    before = np.cumsum(codes * powers[:length], axis=1, dtype=np.uint64)
    after = (before[:, -1:] - before) * np.uint64(pow(BASE, -1, 1 << 64))
    without = before - codes * powers[:length] + after
    # Taking away any symbol of a run of equal ones gives the same word.
    row, at = np.nonzero(np.diff(codes.astype(np.int64), axis=1, append=0))
    return own, np.concatenate([*rows, row]), np.concatenate([*edits, without[row, at]])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: each pair of words of ``vocabulary`` (word, n) that one inserted, deleted or replaced letter tells apart."""
    length = F.least(F.length("word"), F.lit(LONG)).alias("length")
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(length).count().collect()}
    sizes = alphabet_sizes(counts)

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["word"].str.len()):
                step = max(EDITS // (int(size) * int(sizes[min(size, LONG)])), 1)
                for start in range(0, len(group), step):
                    some = group.iloc[start : start + step]
                    letters = np.frombuffer("".join(some["word"]).encode("utf-32-le"), "<u4").reshape(len(some), -1)
                    own, rows, edits = reduced_edits(letters, sizes)
                    order = np.argsort(rows, kind="stable")
                    parts = np.split(edits[order].view(np.int64), np.cumsum(np.bincount(rows))[:-1])
                    yield pd.DataFrame({"word": some["word"], "n": some["n"], "own": own.view(np.int64), "edits": parts})

    words = stored(vocabulary.where("word != ''").mapInPandas(edit, "word string, n long, own long, edits array<long>"), "reduced-words")
    edited = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.posexplode("edits").alias("edit", "own"))
    others = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "own")
    # The first edit is the reduced word itself, under which two words would meet twice.
    once = (F.col("edit") > 0) | (F.col("a") < F.col("b"))
    pairs = edited.join(others, "own").where(once & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "a_n", "b", "b_n")


def followed(links: DataFrame) -> DataFrame:
    """``word, root`` for ``links`` (word, root) that lead from word to word, never in a circle: the last word of each way.

    Each turn doubles how far a link leads, and is written to shared storage.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turned = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        links = turned.select("word", "root")
        if turned.where("next is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each ``word`` that ``words`` has at least ``least`` times.

    ``n_near`` counts the words that one inserted, deleted or replaced letter away from it.  Of these
    the most frequent one (ties: the first in code-point order) is its ``form``, if it has at least ``times`` its
    count, which must be over 1.  ``root`` is where its form's form, and so on, ends: the word itself without
    a form.  Null and empty words play no part, and nor do other columns.
    """
    counts = words.where("word != ''").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = stored(counts, "vocabulary")
    pair = F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("near")),
    )
    both = near_words(vocabulary).select(F.inline(pair))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    much = -F.col("best.less") >= times * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much, F.col("best.form")).alias("form"), F.when(much, -F.col("best.less")).alias("form_n"),
    )
    judged = stored(found, "forms")
    roots = followed(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
