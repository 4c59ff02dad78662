import random

from ledgerlake import schemas
from ledgerlake.operators import gaps


def _heights(spark, hs):
    return spark.createDataFrame([(h,) for h in hs], "h long")


def _brute_gaps(hs, start=0):
    out, prev = [], start - 1
    for h in sorted(set(x for x in hs if x >= start)):
        if h > prev + 1:
            out.append((prev + 1, h - 1))
        prev = h
    return out


def test_gaps_example(spark):
    got = sorted((r.gap_from, r.gap_to, r.missing) for r in gaps.height_gaps(_heights(spark, [2, 3, 7, 8])).collect())
    assert got == [(0, 1, 2), (4, 6, 3)]


def test_gaps_brute_force_small_buckets(spark):
    rng = random.Random(3)
    hs = [h for h in range(0, 500) if rng.random() > 0.3] + [37, 37]
    got = sorted((r.gap_from, r.gap_to) for r in gaps.height_gaps(_heights(spark, hs), bucket=16).collect())
    assert got == _brute_gaps(hs)
    report = gaps.completeness(_heights(spark, hs), bucket=16).collect()[0]
    assert report.tip == max(hs) and report.indexed == len(set(hs))
    assert report.missing == max(hs) + 1 - len(set(hs)) and report.gaps == len(got) and not report.complete


def _arrivals(spark, log):
    rows = [(bytes([i % 256, i // 256]) + bytes(30), (None, None, h, 0, None, None, None, 0, None, None, None, None), None, s)
            for i, (s, h) in enumerate(log)]
    return spark.createDataFrame(rows, schemas.BLOCK_ARRIVALS)


def _brute_sync(log):
    out, last = [], 0
    for s, h in sorted(log):
        if last == 0 and h > 0:
            out.append((s, h, "initial", 0, h - 1))
        elif h > last + 1:
            out.append((s, h, "skip", last + 1, h - 1))
        elif h <= last:
            out.append((s, h, "rewind", h, last))
        else:
            out.append((s, h, "next", None, None))
        last = h
    return out


def _brute_retractions(log):
    log = sorted(log)
    out = {}
    for i, (s, h) in enumerate(log):
        for s2, h2 in log[i + 1:]:
            if h2 <= h:
                out[s] = s2
                break
    return out
