"""Ids stored at several heights, and what is left of them when heights are undone.  All rows are made up for the tests."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.store import TableStore

NAME = "id string, name string, address string, blockno long, tx string"
TX = (
    "id string, ts timestamp, blockno long, `from` string, `to` string, amount string, amount_float float, "
    "type string, category string, method string, token_transfers long"
)


@pytest.fixture
def store(spark):
    name = "v_" + uuid.uuid4().hex[:8]
    made = TableStore(spark, name, tempfile.mkdtemp(prefix="versions-") + "/" + name, 10).create()
    yield made
    made.drop()


def names(spark, *rows):
    return spark.createDataFrame([(i, "n", address, height, "t") for i, address, height in rows], NAME)


def txs(spark, *rows):
    return spark.createDataFrame([(i, None, height, method, "", "0", 0.0, "0", "", method, 0) for i, method, height in rows], TX)


def shown(store, table, column):
    return {r["id"]: (r[column], r["blockno"]) for r in store.read(table).collect()}


def test_undone_version_gives_way_to_the_one_before(spark, store):
    store.add("name", names(spark, ("a", "first", 5), ("b", "only", 6)))
    store.add("tx", txs(spark, ("x", "first", 5), ("y", "only", 6)))
    store.add("name", names(spark, ("a", "second", 25), ("c", "new", 26)))
    store.add("tx", txs(spark, ("x", "second", 25)))
    assert shown(store, "name", "address") == {"a": ("second", 25), "b": ("only", 6), "c": ("new", 26)}
    assert shown(store, "tx", "method") == {"x": ("first", 5), "y": ("only", 6)}
    assert store.delete_heights(25) == {"block": (0, 0), "tx": (0, 2), "name": (1, 2), "token": (0, 0), "token_transfer": (0, 0)}
    assert shown(store, "name", "address") == {"a": ("first", 5), "b": ("only", 6)}
    # The other way round: the lower height goes, and the higher one takes its place.
    store.add("tx", txs(spark, ("x", "third", 31)))
    store.delete_heights(0, 9, report=False)
    assert shown(store, "tx", "method") == {"x": ("third", 31)}


def test_ranges_and_counts_see_one_version(spark, store):
    store.add("name", names(spark, ("a", "first", 5)))
    store.add("name", names(spark, ("a", "second", 15), ("b", "other", 16)))
    assert store.count("name") == 2
    assert store.read_range("name", 0, 9).count() == 0
    assert [r.address for r in store.read_range("name", 15, 15).collect()] == ["second"]


def test_replacing_heights_is_repeatable_and_leaves_others_alone(spark, store):
    store.add("name", names(spark, ("a", "old", 3), ("b", "kept", 4), ("c", "kept", 12)))
    among = spark.createDataFrame([(3,), (12,)], "height long")
    for _ in range(2):
        store.replace({"name": names(spark, ("a", "new", 3))}, 0, 9, among)
        assert shown(store, "name", "address") == {"a": ("new", 3), "b": ("kept", 4), "c": ("kept", 12)}


def test_heights_without_rows_are_not_rewritten(spark, store):
    store.add("name", names(spark, ("a", "x", 3)))
    files = {r[0] for r in store.stored("name").select(F.input_file_name()).collect()}
    store.delete_heights(4, report=False)
    assert {r[0] for r in store.stored("name").select(F.input_file_name()).collect()} == files


def test_a_write_reads_only_the_index_parts_of_its_ids(spark, store):
    store.add("name", names(spark, *[(f"id{i}", "x", i) for i in range(200)]))
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {store.qualified('ids')}").collect()}
    assert len(parts) == 16
    store.add("name", names(spark, ("id7", "y", 500)))
    repeated = spark.table(store.qualified("repeated_ids")).collect()
    assert [(r.id, r.table) for r in repeated] == [("id7", "name")]
    assert shown(store, "name", "address")["id7"] == ("y", 500)
