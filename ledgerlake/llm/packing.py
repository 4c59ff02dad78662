"""Packing: documents into training sequences of fixed length, improved by local search.

Texts become token ids once, and only lengths and checksums go on.  Pieces are
dealt at random into groups of bounded size.  Each group is packed best-fit and
then improved: documents move or are exchanged between underfull sequences so
that full ones get fuller, until the emptiest ones are empty.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

GROUP_PIECES = 20_000
MEMORY = 1_000_000
# How the vocabulary's tokenizer splits a text before it merges bytes, and its only special token.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
UNSPLITTABLE = re.compile(r" \s| \Z")


@cache
def token_ids(ranks_file: str) -> Callable[[str | None], bytes]:
    """A function that gives a text's ids as little-endian 32-bit numbers.

    ``ranks_file`` has the tokens of a byte-level BPE vocabulary and their ids.
    Such a tokenizer never joins letters across a single space, so a text is cut
    before such spaces and the ids of each part are remembered.  Texts with runs of
    white space after a space are encoded whole.  One function for each file serves
    all tasks of a Python worker.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    end = {END_OF_TEXT: len(ranks)}
    encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=end)
    encode = encoding.encode_ordinary
    known: dict[str, bytes] = {}

    def packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def ids_of(text: str | None) -> bytes:
        text = text or ""
        if END_OF_TEXT in text:
            return packed(encoding.encode(text, allowed_special="all"))
        if UNSPLITTABLE.search(text):
            return packed(encode(text))
        first, *rest = text.split(" ")
        found = [packed(encode(first))]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                if len(known) >= MEMORY:
                    known.clear()
                ids = known[word] = packed(encode(" " + word))
            found.append(ids)
        return b"".join(found)

    return ids_of


def pieces(documents: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's pieces: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and then ``end_id``.  One longer than ``size`` is cut into
    pieces of ``size``; what is over stands in the first piece.  Null texts are empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = token_ids(ranks_file), array("I", [end_id]).tobytes()
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                total = len(ids) // 4
                edges = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    found.append((doc_id, piece, a, b - a, crc32(ids[4 * a : 4 * b])))
            table = pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield table.astype({"doc_id": "Int64"})

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Packer:
    """Bins of one group; ``bin_of`` says where each piece is.

    The first placing is best from long pieces to short ones, and the search works on what is left then.  It tries
    pairs among the eight longest pieces of a bin only.
    """

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths.astype(np.int64), size
        self.bin_of = np.zeros(len(lengths), np.int64)
        self.free = np.zeros(0, np.int64)
        self.best_fit()

    def best_fit(self) -> None:
        """In the given order, each into the fullest bin that has room."""
        free: list[int] = []
        with_room: list[list[int]] = [[] for _ in range(self.size + 1)]
        some = 0  # bit r is set if a bin has r ids of room
        for i, length in enumerate(self.lengths.tolist()):
            fitting = some >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                at = with_room[room].pop()
                if not with_room[room]:
                    some &= ~(1 << room)
            else:
                at, room = len(free), self.size
                free.append(0)
            self.bin_of[i] = at
            free[at] = room - length
            with_room[room - length].append(at)
            some |= 1 << (room - length)
        self.free = np.array(free, np.int64)

    def _move(self, i: int, to: int) -> None:
        self.free[self.bin_of[i]] += self.lengths[i]
        self.free[to] -= self.lengths[i]
        self.bin_of[i] = to

    def _improve(self, source: int, items: np.ndarray, others: np.ndarray) -> bool:
        """One step that takes ids out of ``source`` into a fuller bin, if there is one."""
        room, length = self.free, self.lengths
        open_bins = np.flatnonzero((room > 0) & (room < self.size))
        open_bins = open_bins[open_bins != source]
        for i in items:
            fitting = open_bins[room[open_bins] >= length[i]]
            if len(fitting):
                self._move(i, fitting[np.argmin(room[fitting])])
                return True
        others = others[(self.bin_of[others] != source) & (room[self.bin_of[others]] > 0)]
        spare, theirs = room[self.bin_of[others]], length[others]
        sets = [[i] for i in items] + [[i, j] for n, i in enumerate(items[:8]) for j in items[n + 1 : 8]]
        for own in sets:  # one or two for one of theirs
            gain = length[own].sum() - theirs
            gain = np.where((gain > 0) & (gain <= spare), gain, 0)
            if gain.any():
                other = others[np.argmax(gain)]
                at = self.bin_of[other]
                self._move(other, source)
                for i in own:
                    self._move(i, at)
                return True
        return False

    def improve(self, patience: int = 30) -> None:
        """Empty the emptiest bins until ``patience`` of them in a row can't be emptied, or none can be spared."""
        stuck: set[int] = set()
        failed = 0
        others = np.flatnonzero(self.free[self.bin_of] > 0)
        while failed < patience and self.free[self.free < self.size].sum() >= self.size:
            order = np.argsort(-np.where(self.free < self.size, self.free, -1), kind="stable")
            source = next((b for b in order[: len(stuck) + 1].tolist() if b not in stuck), None)
            if source is None:
                break
            while len(items := np.flatnonzero(self.bin_of == source)):
                if not self._improve(source, items[np.argsort(-self.lengths[items])], others):
                    stuck.add(source)
                    failed += 1
                    break
            else:
                failed = 0


def pack(documents: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``, their place in a sequence of at most ``size`` ids.

    Full pieces are sequences of their own.  Repeated rows and ids are packed like
    others, and an empty table gives an empty one.
    """
    cut = stored(pieces(documents, ranks_file, size, end_id), "pieces")
    numbered = stored(cut.withColumn("number", F.monotonically_increasing_id()), "numbered-pieces")
    full = numbered.where(F.col("length") == size).select(
        *cut.columns, (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    short = numbered.where(F.col("length") < size)
    groups = -(-short.count() // GROUP_PIECES) or 1
    columns = full.columns

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "number"], ascending=[False, True], ignore_index=True)
        packer = Packer(group["length"].to_numpy(), size)
        packer.improve()
        place = int(group["place"].iloc[0])
        found = group.assign(sequence_id=(place << 32) + packer.bin_of)
        found["offset"] = found.groupby("sequence_id")["length"].cumsum() - found["length"]
        return found[columns]

    dealt = short.withColumn("place", F.pmod(F.xxhash64("number"), F.lit(groups)).cast("int"))
    return full.union(dealt.groupBy("place").applyInPandas(place, full.schema))
