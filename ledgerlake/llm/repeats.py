"""Repeated passages: bytes of strings that stand somewhere else too, by sorted suffixes.

Sorting every suffix would take many times the space of the texts.  Instead, each
window of ``LENGTH`` bytes picks an anchor inside it by hash, so equal windows pick
equal anchors.  Only suffixes at anchors whose first bytes occur twice are sorted:

1. Each lot of texts gives sorted runs of suffixes, front-coded: a suffix keeps
   only what it doesn't share with the one before it.  The larger the input, the more and the
   shorter the runs of a lot, so all work that has a price by the piece is done once for a lot.
2. Runs that may hold equal suffixes meet in one task.  A loser tree merges them
   and never compares a prefix again that is known to be shared.
3. Neighbours in the merged order that share enough to the right, and agree on the
   bytes to the left of their anchors, are repeated windows.

An anchor that stands in very many texts, such as one in a common header, would put
all its suffixes into one task.  Its windows are dealt out by their own digests instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import count as count_up

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored, text_key

LENGTH, GRAM = 200, 50
LEFT = LENGTH - GRAM
FILTER_BITS, SLICE_BITS = 27, 6
CHUNK = 1 << 22
ANCHOR_BLOCK = 1 << 13
LOT_BITS = 32
PLACE_SUFFIXES, PLACE_WINDOWS = 50_000, 2_000_000
RUN_BYTES, RUN_WINDOWS = 1 << 23, 200_000
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on, from running sums."""
    up, down = _powers(int(BASE), len(data) + 1), _powers(pow(int(BASE), -1, 1 << 64), len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])))
    mixed = (sums[size:] - sums[:-size]) * down[: len(data) - size + 1]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, none: int) -> np.ndarray:
    """The smallest or largest of the ``width`` values from each place on."""
    padded = np.concatenate((values, np.full(-len(values) % width, none, np.uint64))).reshape(-1, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    back = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places whose hash is the smallest of some window, these hashes, and the first and last start of such windows.

    The windows that a place is the anchor of start next to each other.  Texts
    are read in overlapping chunks, so memory is bounded for any length.
    """
    width, places, hashes, firsts, lasts = LEFT + 1, [], [], [], []
    for start in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        part = gram_hashes(data[start : start + CHUNK + LENGTH - 1], GRAM)
        least = _sliding(part, width, np.minimum, 2**64 - 1)
        edge = np.zeros(width - 1, np.uint64)
        padded = np.concatenate((edge, least, edge))
        chosen = np.flatnonzero(_sliding(padded, width, np.maximum, 0) == part)
        around = np.lib.stride_tricks.sliding_window_view(padded, width)
        for some in np.array_split(chosen, len(chosen) // ANCHOR_BLOCK + 1):
            anchored = around[some] == part[some, None]
            firsts.append(some - LEFT + anchored.argmax(axis=1) + start)
            lasts.append(firsts[-1] + anchored.sum(axis=1) - 1)
        places.append(chosen + start)
        hashes.append(part[chosen])
    if not sum(map(len, places)):
        none = np.zeros(0, np.int64)
        return none, np.zeros(0, np.uint64), none, none
    places, hashes, firsts, lasts = (np.concatenate(x) for x in (places, hashes, firsts, lasts))
    # A place in two chunks is found twice, and its windows continue from one to the other.
    order = np.argsort(places, kind="stable")
    found, groups = np.unique(places[order], return_index=True)
    return found, hashes[order][groups], np.minimum.reduceat(firsts[order], groups), np.maximum.reduceat(lasts[order], groups)


def shared(a: bytes, b: bytes, known: int) -> int:
    """How many first bytes two strings share, if the first ``known`` are shared."""
    end = min(len(a), len(b))
    x, y = a[known:end], b[known:end]
    if x == y:
        return end
    return end - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """For sorted strings, what each shares with the one before, and the rest of it."""
    common = [0] * bool(strings) + [shared(a, b, 0) for a, b in zip(strings, strings[1:])]
    return np.array(common, np.uint8), [s[n:] for s, n in zip(strings, common)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs: yields the run and what the string shares with the one before.

    A loser tree holds, for each run's next string, what it shares with the last
    string that left.  Of two strings the one that shares more comes first; only
    if both share as much are the bytes behind that prefix compared.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    streams = [zip(*run) for run in runs]
    heads: list[bytes | None] = [None] * size
    known = [0] * size

    def advance(i: int) -> None:
        step = next(streams[i], None) if i < len(streams) else None
        heads[i], known[i] = (None, -1) if step is None else ((heads[i] or b"")[: step[0]] + step[1], int(step[0]))

    def first(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if heads[a] is None:
            return a, b
        common = shared(heads[a], heads[b], known[a])
        if heads[a][common:] > heads[b][common:]:
            a, b = b, a
        known[b] = common
        return a, b

    for i in range(size):
        advance(i)
    losers, level = [0] * size, list(range(size))
    at = size
    while len(level) > 1:
        at //= 2
        pairs = [first(a, b) for a, b in zip(level[::2], level[1::2])]
        level = [a for a, _ in pairs]
        losers[at : at + len(pairs)] = [b for _, b in pairs]
    winner = level[0]
    while heads[winner] is not None:
        yield winner, known[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = first(winner, losers[node])
            node //= 2


def repeated_offsets(common: np.ndarray, rights: np.ndarray, lefts: np.ndarray, sizes: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For merged suffixes, which windows that start 0 to ``LEFT`` bytes before the anchor are repeated.

    ``rights`` has the lengths of the suffixes, ``lefts`` the bytes before each anchor, nearest
    first, ``sizes`` how many there are, and ``copies`` how often each entry occurs.
    """
    found = np.zeros((len(common), LEFT + 1), bool)
    before = np.zeros(len(common), np.uint64)
    for offset in range(LEFT + 1):
        if offset:
            before = (before + lefts[:, offset - 1] + np.uint64(1)) * BASE
        group = np.cumsum(common < LENGTH - offset).astype(np.uint64)
        able = np.flatnonzero((rights >= LENGTH - offset) & (sizes >= offset))
        keys = (before[able] ^ (before[able] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + group[able] * BASE
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        if len(starts):
            often = np.add.reduceat(copies[able[order]], starts) > 1
            found[able[order], offset] = np.repeat(often, np.diff(np.append(starts, len(order))))
    return found


def equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows of two numbers next to each other, and where each group starts in it."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    ranked = keys[order]
    return order, np.flatnonzero(np.append(True, (ranked[1:] != ranked[:-1]).any(axis=1)))


def joined_ranges(a: np.ndarray, b: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """One row for each text (a, b), with the starts and ends of its ranges; those that overlap or touch are joined."""
    if not len(start):
        return pd.DataFrame({"a": a, "b": b, "starts": None, "ends": None})
    order = np.lexsort((start, b, a))
    a, b, start, end = a[order], b[order], start[order], end[order]
    text = np.cumsum((np.diff(a, prepend=a[:1]) != 0) | (np.diff(b, prepend=b[:1]) != 0))
    # Every text has a stretch of numbers of its own, so one running maximum serves all.
    stretch = text * (int(end.max()) + 1)
    reached = np.maximum.accumulate(end + stretch)
    new = np.flatnonzero(np.append(True, (start + stretch)[1:] > reached[:-1]))
    ends = (reached - stretch)[np.append(new[1:], len(start)) - 1]
    first = np.flatnonzero(np.append(True, np.diff(text[new]) != 0))
    starts, ends = np.split(start[new], first[1:]), np.split(ends, first[1:])
    return pd.DataFrame({"a": a[new[first]], "b": b[new[first]], "starts": starts, "ends": ends})


def _arrays(*arrays: np.ndarray) -> list[bytes]:
    return [zstandard.compress(a.tobytes()) for a in arrays]


def _array(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def _distinct(batch: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray, int]]:
    """Both key halves, the bytes and the number of copies of each text of a batch."""
    for (a, b), rows in batch.groupby(["a", "b"], sort=False).indices.items():
        yield a, b, np.frombuffer((batch["text"].iat[rows[0]] or "").encode("utf-8", "replace"), np.uint8), len(rows)


def removable_ranges(documents: DataFrame) -> DataFrame:
    """``a, b`` (the key of a text) and ``ranges`` (starts, ends) of its UTF-8 bytes that are repeated windows, perhaps overlapping."""
    spark = documents.sparkSession
    texts = documents.select(F.inline(F.array(text_key(F.col("text")))), "text").where(F.octet_length("text") >= LENGTH)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.repeat(h, min(n, 2))) for _, _, data, n in _distinct(batch) for h in [anchors(data)[1]]]
            if found:
                grams, times = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"gram": grams.view(np.int64), "times": times})

    shift = 64 - SLICE_BITS
    repeated = stored(
        texts.mapInPandas(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
        .where("times > 1").withColumn("slice", F.shiftrightunsigned("gram", shift)),
        "repeated-grams",
    )
    bits = FILTER_BITS - SLICE_BITS

    def mark(slice_: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << bits, bool)
        grams = slice_["gram"].to_numpy(np.int64).view(np.uint64)
        flags[(grams >> np.uint64(64 - FILTER_BITS)) & np.uint64((1 << bits) - 1)] = True
        return pd.DataFrame({"slice": slice_["slice"].iloc[:1], "flags": [np.packbits(flags).tobytes()]})

    # A filter of fixed size (16 MB): when it fills up, more suffixes are sorted, with the same result.
    table = np.zeros((1 << SLICE_BITS, 1 << bits >> 3), np.uint8)
    slots = F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("slot")
    distinct = repeated.groupBy("slice", slots).agg(F.any_value("gram").alias("gram"), F.sum("times").alias("times"))
    total = repeated.agg(F.sum("times")).first()[0] or 0
    for row in distinct.groupBy("slice").applyInPandas(mark, "slice long, flags binary").toLocalIterator():
        table[row["slice"]] = np.frombuffer(row["flags"], np.uint8)
    wanted = spark.sparkContext.broadcast(table.ravel())
    places = np.uint64(-(-total // PLACE_SUFFIXES) or 1)
    # Anchors that would fill a place alone.  There are at most as many as places.
    often = repeated.where(F.col("times") > PLACE_SUFFIXES).select("gram", "times").toPandas()
    frequent = spark.sparkContext.broadcast(np.sort(often["gram"].to_numpy(np.int64).view(np.uint64)))
    window_places = np.uint64(-(-int(often["times"].sum()) * (LEFT + 1) // PLACE_WINDOWS) or 1)

    def lot(parts: list[int], runs: list[bytes], spots: np.ndarray, times: np.ndarray, number: int) -> pd.DataFrame:
        """The runs of a lot by their places, in ascending order, and one row with where all their entries stand."""
        number |= TaskContext.get().partitionId() << LOT_BITS
        where = _arrays(spots, times.astype(np.int32))
        return pd.DataFrame({"lot": number, "part": [*parts, -1 - number], "run": [*runs, None], "spots": [None] * len(runs) + [where]})

    def sorted_runs(entries: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int, int]]]], weights: dict, number: int) -> Iterator[pd.DataFrame]:
        if not entries:
            return
        compress, parts, runs, spots, times = zstandard.ZstdCompressor().compress, sorted(entries), [], [], []
        for place in parts:
            found = entries[place]
            order = sorted(found)
            common, rest = front_code([right for right, _ in order])
            numbers = common.tobytes(), bytes(map(len, rest)), bytes([len(left) for _, left in order]), bytes([min(weights[e], 2) for e in order])
            runs.append(compress(b"".join((len(order).to_bytes(4, "little"), *numbers, *rest, *[left for _, left in order]))))
            for entry in order:
                spots += found[entry]
                times.append(len(found[entry]))
        yield lot(parts, runs, np.array(spots, np.int64), np.array(times), number)

    def window_runs(digests: list[bytes], spots: list[tuple[int, int, int, int, int]], number: int) -> Iterator[pd.DataFrame]:
        """Distinct digests of windows by place.  ``spots`` has a text's key, the first and last start, and the copies."""
        if not spots:
            return
        keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        a, b, first, last, times = np.array(spots, np.int64).T
        sizes = last - first + 1
        starts = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
        where = np.column_stack((np.repeat(a, sizes), np.repeat(b, sizes), starts))
        order, groups = equal_keys(keys)
        counts = np.diff(np.append(groups, len(order)))
        copies = np.minimum(np.add.reduceat(np.repeat(times, sizes)[order], groups), 2).astype(np.uint8)
        found = keys[order[groups]]
        dealt = found[:, 0] % window_places
        by_place = np.argsort(dealt, kind="stable")
        n = counts[by_place]
        each = np.arange(n.sum()) + np.repeat(groups[by_place] - np.cumsum(n) + n, n)
        compress, parts, runs = zstandard.ZstdCompressor().compress, [], []
        for some in np.split(by_place, np.flatnonzero(np.diff(dealt[by_place])) + 1):
            parts.append(int(places) + int(dealt[some[0]]))
            runs.append(compress(found[some].tobytes() + copies[some].tobytes()))
        yield lot(parts, runs, where[order[each]], n, number)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lots of sorted, front-coded runs of suffixes, one for each place and ``RUN_BYTES`` of text, with where they stand.

        Windows of frequent anchors are in lots of their own, as runs of digests at places behind the others.
        """
        flags, common, numbers = wanted.value, frequent.value, count_up()
        for batch in batches:
            entries, weights, digests, spots, size = {}, {}, [], [], 0
            for a, b, data, times in _distinct(batch):
                at, hashes, first, last = anchors(data)
                slot = hashes >> np.uint64(64 - FILTER_BITS)
                keep = (flags[(slot >> np.uint64(3)).astype(np.int64)] >> (7 - (slot & np.uint64(7))).astype(np.uint8)) & 1 > 0
                whole = data.tobytes()
                if len(common):
                    alone = keep & np.isin(hashes, common)
                    keep = keep & ~alone
                    for start, end in zip(first[alone].tolist(), last[alone].tolist()):
                        digests += [blake2b(whole[i : i + LENGTH], digest_size=16).digest() for i in range(start, end + 1)]
                        spots.append((a, b, start, end, times))
                        if len(digests) > RUN_WINDOWS:
                            yield from window_runs(digests, spots, next(numbers))
                            digests, spots = [], []
                dealt = (hashes[keep] >> np.uint64(3)) % places
                for i, start, end, place in zip(*(x.tolist() for x in (at[keep], first[keep], last[keep] + LENGTH, dealt))):
                    entry = whole[i:end], whole[start:i]
                    entries.setdefault(place, {}).setdefault(entry, []).append((a, b, i))
                    weights[entry] = weights.get(entry, 0) + times
                size += len(whole)
                if size > RUN_BYTES:
                    yield from sorted_runs(entries, weights, next(numbers))
                    entries, weights, size = {}, {}, 0
            yield from sorted_runs(entries, weights, next(numbers))
            yield from window_runs(digests, spots, next(numbers))

    # Runs meet by place and are never stored.  Where their entries stand goes in a group for each lot, with
    # a negative number, so no task holds all the places of a passage that is everywhere.
    dealt = texts.mapInPandas(cut, "lot long, part long, run binary, spots array<binary>")

    def match(group: pd.DataFrame) -> pd.DataFrame:
        """One mark for each digest: whether its window is repeated."""
        expand = zstandard.ZstdDecompressor().decompress
        runs = [np.frombuffer(expand(run), np.uint8) for run in group["run"]]
        # 16 bytes of digest and one for the copies
        found = [run[: len(run) // 17 * 16].view(np.uint64).reshape(-1, 2) for run in runs]
        copies = np.concatenate([run[len(run) // 17 * 16 :] for run in runs]).astype(np.int64)
        order, groups = equal_keys(np.concatenate(found))
        marks = np.zeros((len(order), 1), bool)
        marks[order, 0] = np.repeat(np.add.reduceat(copies[order], groups) > 1, np.diff(np.append(groups, len(order))))
        ends = np.cumsum([len(keys) for keys in found])
        packed = [np.packbits(part, axis=1).tobytes() for part in np.split(marks, ends[:-1])]
        return group[["lot", "part"]].assign(marks=packed, spots=None)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        if group["part"].iat[0] < 0:
            return group[["lot", "part"]].assign(marks=None, spots=group["spots"])
        if group["part"].iat[0] >= int(places):
            return match(group)
        coded, lefts, sizes, copies = [], [], [], []
        expand = zstandard.ZstdDecompressor().decompress
        for run in map(expand, group["run"]):
            n = int.from_bytes(run[:4], "little")
            common, lengths, before, times = np.frombuffer(run, np.uint8, 4 * n, 4).reshape(4, n)
            ends = (np.cumsum(lengths, dtype=np.int64) + 4 * n + 4).tolist()
            coded.append((common.tolist(), [run[i:j] for i, j in zip([4 * n + 4, *ends], ends)]))
            lefts.append(run[ends[-1] :])
            sizes.append(before)
            copies.append(times)
        starts = np.cumsum([0, *map(len, sizes)])
        merged = np.array(list(merge_runs(coded)), np.int64).reshape(-1, 2)
        nth = np.zeros(len(merged), np.int64)
        order = np.argsort(merged[:, 0], kind="stable")
        nth[order] = np.arange(len(merged))  # runs stay in order, so the n-th of a run is its n-th entry
        rights = np.concatenate([np.add(c, [len(r) for r in rest]) for c, rest in coded])
        before = np.concatenate(sizes)
        left = np.zeros((len(before), LEFT), np.uint8)
        left[:, ::-1][np.arange(LEFT)[None] >= LEFT - before[:, None].astype(int)] = np.frombuffer(b"".join(lefts), np.uint8)
        marks = np.zeros((len(merged), LEFT + 1), bool)
        marks[nth] = repeated_offsets(
            merged[:, 1], rights[nth], left[nth], before[nth], np.concatenate(copies)[nth].astype(np.int64)
        )
        packed = [np.packbits(marks[i:j], axis=1).tobytes() for i, j in zip(starts, starts[1:])]
        return group[["lot", "part"]].assign(marks=packed, spots=None)

    judged = stored(dealt.groupBy("part").applyInPandas(merge, "lot long, part long, marks binary, spots array<binary>"), "marks")
    in_order = F.array_sort(F.collect_list(F.struct("part", "marks")))["marks"]
    marks = judged.where("marks is not null").groupBy("lot").agg(in_order.alias("marks"))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """From marks of entries to ranges of bytes, wherever an entry stands."""
        for batch in batches:
            for (spots, times), marks in zip(batch["spots"], batch["marks"]):
                times = _array(times, np.int32)
                marks = np.frombuffer(b"".join(marks), np.uint8).reshape(len(times), -1)
                flags = np.pad(np.unpackbits(marks, axis=1)[:, : LEFT + 1].astype(np.int8), ((0, 0), (1, 1)))
                entry, low = np.nonzero(np.diff(flags, axis=1) == 1)
                high = np.nonzero(np.diff(flags, axis=1) == -1)[1] - 1
                spots, first = _array(spots, np.int64).reshape(-1, 3), np.cumsum(times) - times
                each = np.repeat(np.arange(len(entry)), times[entry])
                spot = spots[np.arange(len(each)) - np.repeat(np.cumsum(times[entry]) - times[entry], times[entry]) + first[entry[each]]]
                yield joined_ranges(spot[:, 0], spot[:, 1], spot[:, 2] - high[each], spot[:, 2] - low[each] + LENGTH)

    spots = judged.where("spots is not null").select("lot", "spots")
    ranges = spots.join(marks, "lot").mapInPandas(spread, "a long, b long, starts array<long>, ends array<long>")
    pairs = F.collect_list(F.arrays_zip("starts", "ends"))
    return ranges.groupBy("a", "b").agg(F.flatten(pairs).alias("ranges"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``, the bytes that are left.

    A byte goes if some string of ``LENGTH`` bytes over it also starts anywhere else, in the same
    document or another.  Null texts are empty; shorter texts than that stay whole.
    """
    ranges = stored(removable_ranges(documents), "ranges")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.inline(F.array(text_key(F.col("text")))))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["ranges"]):
                data, kept, at, removed, count = text.encode("utf-8", "replace"), [], 0, 0, 0
                last = -1
                for start, end in sorted((s["starts"], s["ends"]) for s in (spans if spans is not None else ())):
                    count += start > last
                    kept.append(data[at:start])
                    removed += max(end - max(start, at), 0)
                    at = last = max(at, end)
                kept = b"".join(kept) + data[at:]
                found.append((doc_id, len(data), removed, count, sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(
                found, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            ).astype({"doc_id": "Int64"})

    return rows.join(ranges, ["a", "b"], "left").select("doc_id", "text", "ranges").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
