import random

from pyspark.sql import functions as F

from ledgerlake.operators.asof import asof_latest
from ledgerlake.operators.names import resolution_table


def _addr(tag: int) -> bytes:
    return bytes([2]) + bytes([tag]) * 32


def test_resolution_example(spark):
    states = spark.createDataFrame(
        [("n", 10, 1, _addr(0xA)), ("n", 20, 1, _addr(0xB)), ("gone", 5, 1, None)],
        "name string, block_no long, seq long, destination binary",
    )
    probes = spark.createDataFrame([("n", 9), ("n", 10), ("n", 19), ("n", 20), ("gone", 7)], "name string, height long")
    got = {(r.name, r.height): r.resolved for r in resolution_table(probes, states, range_width=4).collect()}
    a = resolution_table(
        spark.createDataFrame([("n", 10)], "name string, height long"), states, range_width=100
    ).collect()[0].resolved
    assert got[("n", 9)] == "UNRESOLVED: n"
    assert got[("n", 10)] == a == got[("n", 19)]
    assert got[("n", 20)] != a
    assert got[("gone", 7)] == ""


def test_asof_matches_brute_force_across_ranges(spark):
    rng = random.Random(7)
    # One hot key holding most states and probes, plus a few quiet ones.
    states = []
    for i in range(400):
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        states.append((key, rng.randrange(0, 300), rng.randrange(0, 3), i if rng.random() > 0.1 else None))
    probes = [(rng.choice(["hot", "a", "b", "c", "none"]), rng.randrange(0, 320)) for _ in range(300)]
    sdf = spark.createDataFrame(states, "k string, p long, t long, v long")
    pdf = spark.createDataFrame(probes, "k string, p long")
    got = {
        (r.k, r.p): (None if r._found is None else ("found", r._found.v))
        for r in asof_latest(pdf, sdf, "k", "p", "t", "v", range_width=16).collect()
    }
    for k, p in set(probes):
        cands = [s for s in states if s[0] == k and s[1] <= p]
        want = None
        if cands:
            best = max(cands, key=lambda s: (s[1], s[2], s[3] if s[3] is not None else -1))
            # ties on (position, tiebreak) do not occur often; accept any of the tied values
            tied = [s[3] for s in cands if (s[1], s[2]) == (best[1], best[2])]
            assert got[(k, p)][0] == "found" and got[(k, p)][1] in tied
            continue
        assert got[(k, p)] == want
