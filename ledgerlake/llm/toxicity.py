"""Toxicity: a linear classifier over character n-grams, scaled by naive Bayes ratios.

A document is the set of its hashed character n-grams.  Each n-gram counts with
the logarithm of how much more often toxic documents hold it than others (its
naive Bayes log-count ratio), and logistic regression learns a weight on top.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import partial_results, with_scores

CHUNK = 1 << 20


@dataclass(frozen=True)
class Features:
    """Which n-grams are taken and how many hash slots they share."""

    orders: tuple[int, ...] = (4, 5)
    bits: int = 20


def ngram_slots(text: str | None, features: Features, wanted: np.ndarray | None = None) -> np.ndarray:
    """The sorted hash slots of a text's character n-grams, only ``wanted`` ones if given.

    The text is read in overlapping chunks, so memory is bounded for any length.
    """
    lowered = f" {(text or '').lower()} "
    shift, longest, found = np.uint32(32 - features.bits), max(features.orders), []
    for start in range(0, len(lowered), CHUNK):
        piece = lowered[start : start + CHUNK + longest - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        rolled = codes
        for order in range(2, min(longest, len(codes)) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) + codes[order - 1 :]
            if order in features.orders:
                slots = (rolled * np.uint32(0x9E3779B1)) >> shift
                found.append(np.unique(slots) if wanted is None else slots[wanted[slots]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


@dataclass
class ToxicityModel:
    """``weights`` of the telling hash ``slots``, with the log-count ratios already multiplied in."""

    features: Features
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability of each text to be toxic; one without telling n-grams gets the bias alone."""
        weights = np.zeros(1 << self.features.bits, np.float32)
        weights[self.slots] = self.weights
        wanted = weights != 0
        raw = [weights[ngram_slots(text, self.features, wanted)].sum() for text in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(raw, float) + self.bias, -30, 30)))


def document_counts(rows: DataFrame, features: Features) -> DataFrame:
    """``slot``, and how many toxic and other documents hold an n-gram of that slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((2, 1 << features.bits), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found[int(label > 0), ngram_slots(text, features)] += 1
        slots = np.flatnonzero(found.any(axis=0))
        for some in np.array_split(slots, len(slots) // 100_000 + 1):
            yield pd.DataFrame({"slot": some, "others": found[0, some], "toxic": found[1, some]})

    counted = rows.mapInPandas(count, "slot int, others int, toxic int")
    return counted.groupBy("slot").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))


def fit_toxicity(
    rows: DataFrame,
    features: Features = Features(),
    smoothing: float = 0.008,
    least_ratio: float = 1.2,
    rounds: int = 2,
    steps: int = 20_000,
    rate: float = 0.05,
) -> ToxicityModel:
    """Learn from ``rows`` (text, label), which must be a stored, bounded table.

    Spark counts in how many documents each n-gram stands, which gives the
    log-count ratios.  Ratios nearer to 0 than ``least_ratio`` tell nothing, nor do
    those within three deviations of chance; only the others reach the driver.
    Then, ``rounds`` times, each partition improves the current weights on its own
    rows for about ``steps`` steps, and the driver takes their mean.  With one
    class only, or no rows, every text gets the share of toxic rows.
    """
    sizes = {r.toxic: r["count"] for r in rows.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    docs = np.array([sizes.get(False, 0), sizes.get(True, 0)], float)
    prior = (docs + 0.5) / (docs.sum() + 1)
    bias = float(np.log(prior[1] / prior[0]))
    untold = ToxicityModel(features, np.zeros(0, np.int32), np.zeros(0, np.float32), bias)
    if not docs.all():
        return untold
    extra = max(2.0, smoothing * docs.sum())  # documents that are thought to hold each n-gram, in both classes alike
    share = [F.log((F.col(c) + float(extra * prior[i])) / float(docs[i])) for i, c in enumerate(("others", "toxic"))]
    chance = (F.col("others") + F.col("toxic")) * float(prior[1])
    telling = (
        document_counts(rows, features)
        .withColumn("ratio", share[1] - share[0])
        .where((F.abs("ratio") >= least_ratio) & (F.abs(F.col("toxic") - chance) >= 3 * F.sqrt(chance + 1)))
        .select("slot", "ratio")
        .toArrow()
        .sort_by("slot")
    )
    slots = telling["slot"].to_numpy()
    ratios = telling["ratio"].to_numpy().astype(np.float32)
    if not len(slots):
        return untold
    weights = np.full(len(slots), 0.3, np.float32)

    for turn in range(rounds):

        def improve(batches: Iterator[pd.DataFrame], weights=weights, bias=bias, turn=turn) -> list[np.ndarray]:
            wanted, examples = np.zeros(1 << features.bits, bool), []
            wanted[slots] = True
            for batch in batches:
                for text, label in zip(batch["text"], batch["label"]):
                    places = np.searchsorted(slots, ngram_slots(text, features, wanted))
                    examples.append((places, float(label > 0)))
            weights, order = weights.copy(), np.random.default_rng(turn)
            passes = -(-steps // len(examples)) if examples else 0
            for epoch in range(passes):
                step = rate / (1 + 4 * (turn + epoch / passes))
                for i in order.permutation(len(examples)):
                    places, label = examples[i]
                    scaled = ratios[places]
                    guess = 1 / (1 + np.exp(-np.clip((weights[places] * scaled).sum() + bias, -30, 30)))
                    weights[places] -= step * (guess - label) * scaled / (1 + len(places)) ** 0.5
                    bias -= step * (guess - label)
            return [weights, np.array([bias]), np.array([len(examples)])] if examples else []

        parts = partial_results(rows, improve)
        part = np.array([p[2][0] for p in parts]) / sum(p[2][0] for p in parts)
        weights = sum(s * p[0] for s, p in zip(part, parts)).astype(np.float32)
        bias = float(sum(s * p[1][0] for s, p in zip(part, parts)))
    return ToxicityModel(features, slots, weights * ratios, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only ``text`` is read for the score.  Null texts count as empty, all rows and
    columns stay, and columns named like the two new ones are replaced.
    """
    return with_scores(documents, model.scores, threshold)
