"""Quality: supervised embeddings of hashed words and character n-grams.

Words, pairs of neighbouring words and character n-grams each have a vector in
one hashed table.  A document is the mean of them, and a softmax layer tells low
from high quality.  Stochastic gradient descent in numpy learns both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerlake.llm.common import partial_results, with_scores

CHUNK = 1 << 20


@dataclass(frozen=True)
class Subwords:
    """The hashed table's size and the lengths of the character n-grams."""

    bits: int = 17
    orders: tuple[int, ...] = (2, 4)

    def of(self, text: str | None) -> Iterator[np.ndarray]:
        """The slots of a text, repeats included, in pieces of bounded size.

        A pair of equal words has the same slot whatever the word is, so
        repetition shows for words that were never seen in training.
        """
        text = text or ""
        shift = np.uint32(32 - self.bits)
        for start in range(0, len(text), CHUNK):
            codes = np.frombuffer(text[start : start + CHUNK].encode("utf-32-le", "replace"), np.uint32)
            rolled = codes
            for order in range(2, min(max(self.orders), len(codes)) + 1):
                rolled = rolled[:-1] * np.uint32(0x01000193) + codes[order - 1 :]
                if order in self.orders:
                    yield (rolled * np.uint32(0x9E3779B1 + 2 * order)) >> shift
            letters = codes > 32
            starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1])))
            if len(starts):
                place = np.arange(len(codes), dtype=np.uint32)
                place[starts[0] :] -= np.repeat(place[starts], np.diff(np.append(starts, len(codes))))
                mixed = np.where(letters, (codes + np.uint32(7)) * (place * np.uint32(0x85EBCA6B) + np.uint32(1)), 0)
                words = np.add.reduceat(mixed.astype(np.uint32), starts, dtype=np.uint32)
                pairs = np.where(words[1:] == words[:-1], 1, words[1:] * np.uint32(31) + words[:-1])
                yield (words * np.uint32(0xC2B2AE35)) >> shift
                yield (pairs.astype(np.uint32) * np.uint32(0x27D4EB2F)) >> shift


@dataclass
class QualityModel:
    """``vectors`` by slot, and the softmax layer: ``output`` (two columns) with ``bias``."""

    subwords: Subwords
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability of high quality; an empty text is judged by the bias alone.

        The softmax of a mean only needs each vector's share of the difference
        between both classes, so one number for each slot is enough.
        """
        along = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        raw = []
        for text in texts:
            total, count = 0.0, 0
            for slots in self.subwords.of(text):
                total, count = total + float(along[slots].sum(dtype=float)), count + len(slots)
            raw.append(total / max(count, 1))
        return 1 / (1 + np.exp(-np.clip(np.array(raw, float) + self.bias[1] - self.bias[0], -30, 30)))


def _examples(batches: Iterator[pd.DataFrame], subwords: Subwords) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each text its slots, their shares in the document's mean, and its class."""
    found = []
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            slots = list(subwords.of(text))
            if slots:
                slots, counts = np.unique(np.concatenate(slots), return_counts=True)
                found.append((slots.astype(np.int32), (counts / counts.sum()).astype(np.float32), int(label > 0)))
    return found


def fit_quality(
    rows: DataFrame,
    subwords: Subwords = Subwords(),
    width: int = 8,
    rounds: int = 2,
    epochs: int = 4,
    rate: float = 1.0,
    seed: int = 7,
) -> QualityModel:
    """Learn from ``rows`` (text, label), which must be a stored, bounded table.

    ``rounds`` times, each partition runs ``epochs`` of gradient descent on its
    own rows from the current model, and the driver takes the mean of the
    results.  Without rows the model gives every text one half.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / width, 1 / width, (1 << subwords.bits, width)).astype(np.float32)
    output, bias = random.normal(0, 0.5, (width, 2)).astype(np.float32), np.zeros(2, np.float32)

    for turn in range(rounds):

        def descend(batches: Iterator[pd.DataFrame], start=(vectors, output, bias), turn=turn) -> list[np.ndarray]:
            vectors, output, bias = (a.copy() for a in start)
            examples = _examples(batches, subwords)
            order = np.random.default_rng(seed + turn)
            for epoch in range(epochs):
                step = rate * (1 - (turn * epochs + epoch) / (rounds * epochs))
                for i in order.permutation(len(examples)):
                    slots, shares, label = examples[i]
                    mean = shares @ vectors[slots]
                    logits = mean @ output + bias
                    slope = np.exp(logits - logits.max())
                    slope /= slope.sum()
                    slope[label] -= 1
                    back = output @ slope
                    output -= 0.1 * step * np.outer(mean, slope)
                    bias -= 0.1 * step * slope
                    vectors[slots] -= (step / (shares @ shares + 0.01) * 0.1) * shares[:, None] * back
            return [vectors, output, bias, np.array([len(examples)])] if examples else []

        parts = partial_results(rows, descend)
        if not parts:
            break
        share = np.array([p[3][0] for p in parts]) / sum(p[3][0] for p in parts)
        vectors, output, bias = (
            sum(s * p[i] for s, p in zip(share, parts)).astype(np.float32).reshape(was.shape)
            for i, was in enumerate((vectors, output, bias))
        )
    else:
        return QualityModel(subwords, vectors, output, bias)
    return QualityModel(subwords, np.zeros_like(vectors), output, np.zeros_like(bias))


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only ``text`` is read for the score.  Null texts count as empty, all rows and
    columns stay, and columns named like the two new ones are replaced.
    """
    return with_scores(documents, model.scores, threshold)
