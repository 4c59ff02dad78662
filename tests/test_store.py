import datetime
import tempfile
import uuid
from ledgerlake.plans.store import TableStore

TS = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def _store(spark, bucket_size=10):
    name = "t_" + uuid.uuid4().hex[:8]
    return TableStore(spark, name, tempfile.mkdtemp(prefix="store-") + "/" + name, bucket_size).create()


def _blocks(spark, heights, tag="a"):
    rows = [(f"{tag}{h}", TS, h, 0, 10, "", "") for h in heights]
    return spark.createDataFrame(rows, "id string, ts timestamp, no long, txs long, size long, reward_account string, reward_amount string")


def _names(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, address string, blockno long, tx string")


def test_rollback_drops_emptied_buckets(spark):
    store = _store(spark)
    store.insert_if_absent("block", _blocks(spark, range(30)))
    assert store.partitions("block") == [0, 1, 2]
    result = store.delete_heights(15, -1)
    assert result["block"] == (15, 15)
    assert store.partitions("block") == [0, 1]
    assert sorted(r.no for r in store.read("block").collect()) == list(range(15))
    # Rolling back twice equals once.
    assert store.delete_heights(15, -1)["block"] == (0, 15)
    store.drop()


def test_first_write_wins_and_conflicts(spark):
    store = _store(spark)
    store.insert_if_absent("block", _blocks(spark, [1, 2]))
    rows = _blocks(spark, [2, 3]).unionByName(_blocks(spark, [3]).selectExpr("id", "ts", "no", "7 as txs", "size", "reward_account", "reward_amount"))
    conflicts = {r.id: r.conflicts for r in store.insert_if_absent("block", rows, order=["txs"]).collect()}
    assert conflicts == {"a2": 1, "a3": 1}
    stored = {r.id: r.txs for r in store.read("block").collect()}
    assert stored == {"a1": 0, "a2": 0, "a3": 0}
    store.drop()


def test_upsert_last_write_wins_and_moves_buckets(spark):
    store = _store(spark)
    store.upsert("name", _names(spark, [("x-1", "x", "A", 5, "1"), ("y-1", "y", "B", 25, "1")]))
    store.upsert("name", _names(spark, [("y-1", "y", "C", 6, "1")]), order=None)
    got = {r.id: (r.address, r.blockno) for r in store.read("name").collect()}
    assert got == {"x-1": ("A", 5), "y-1": ("C", 6)}
    # The bucket that lost its only row is gone.
    assert store.partitions("name") == [0]
    # With an order, an older row does not replace a newer stored one.
    store.upsert("name", _names(spark, [("y-1", "y", "D", 3, "1")]), order=["blockno"])
    assert {r.id: r.address for r in store.read("name").collect()}["y-1"] == "C"
    # Writing the same batch twice changes nothing.
    before = sorted(map(tuple, store.read("name").collect()))
    store.upsert("name", _names(spark, [("y-1", "y", "C", 6, "1")]), order=["blockno"])
    assert sorted(map(tuple, store.read("name").collect())) == before
    store.drop()


def test_read_range_prunes_buckets_and_keeps_exact_heights(spark):
    store = _store(spark)
    store.insert_if_absent("block", _blocks(spark, range(45)))
    for lo, hi in [(0, -1), (7, 23), (10, 19), (31, 31), (40, 100), (50, -1)]:
        got = sorted(r.no for r in store.read_range("block", lo, hi).collect())
        want = [h for h in range(45) if h >= lo and (hi < 0 or h <= hi)]
        assert got == want, (lo, hi)
    plan = store.read_range("block", 12, 18)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and ">= 1)" in plan.split("PartitionFilters")[1]
    store.drop()
