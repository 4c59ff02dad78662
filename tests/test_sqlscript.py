"""SQL scripts: every value comes back as it was.  The texts are made up to hold what could break a literal."""

import datetime
import tempfile

from ledgerlake import schemas
from ledgerlake.plans import sqlscript

ODD = ["it's", 'a "quote"', "back\\slash", "\\'", "line\nbreak\r\n\ttab", "zero\0 and \x1a", "emoji 😀 é  ", "", " trailing ", "'); DROP TABLE tx; --", "NULL", "n" * 2000 + "'\\" * 3000]


def test_scripts_round_trip(spark):
    ts = datetime.datetime(1969, 12, 31, 23, 59, 59, 7, tzinfo=datetime.timezone.utc)
    names = [(text + str(i), text, text, 10**18 + i, text) for i, text in enumerate(ODD)]
    tx = [(f"t{i}", ts if i else None, i, text, "b", "9" * 80, float("inf"), "CALL", None, "", -1) for i, text in enumerate(ODD)]
    tables = {
        "name": spark.createDataFrame(names, schemas.NAME_TABLE), "tx": spark.createDataFrame(tx, schemas.TX_TABLE).coalesce(1),
        "token": spark.createDataFrame([], schemas.TOKEN_TABLE),
    }
    path = tempfile.mkdtemp(prefix="scripts-") + "/out"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        sqlscript.write_scripts(spark, tables, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sqlscript.read_scripts(spark, path, list(tables)).collect()
    assert {(r.table, r.action) for r in got} == {("name", "REPLACE"), ("tx", "INSERT IGNORE")}
    assert sorted(r["values"] for r in got if r.table == "name") == sorted([a, b, c, str(n), d] for a, b, c, n, d in names)
    time = "1969-12-31 23:59:59.000007"
    want = [[i, time if t else None, str(h), a, "b", "9" * 80, "3.4028235E38", "CALL", None, "", "-1"] for i, t, h, a, *_ in tx]
    assert sorted((r["values"] for r in got if r.table == "tx"), key=str) == sorted(want, key=str)
    lines = [r.value for r in spark.read.text(f"{path}/tx").collect()]
    assert lines[0] == sqlscript.SESSION and len(lines) == 2 and lines[1].endswith(");")
    created = [r.value for r in spark.read.text(f"{path}/create").collect()]
    assert [line.split(" (")[0] for line in created[1:]] == [f"CREATE TABLE IF NOT EXISTS `{t}`" for t in tables]


def test_long_rows_are_cut_into_statements(spark):
    rows = spark.range(2500).selectExpr("string(id) id", "'n' name", "'a' address", "id blockno", "'t' tx").coalesce(1)
    found = [r.value for r in sqlscript.statements("name", rows).collect()]
    assert [len(list(sqlscript.parse_statement(line))) for line in found] == [0, 1000, 1000, 500]


def test_scripts_are_not_handed_over_as_whole_files(spark):
    """A pandas function gets thousands of statements at once, each of up to a megabyte."""
    path = tempfile.mkdtemp(prefix="scripts-") + "/out"
    rows = spark.range(3).selectExpr("string(id) id", "'n' name", "'a' address", "id blockno", "'t' tx")
    sqlscript.write_scripts(spark, {"name": rows}, path)
    found = sqlscript.read_scripts(spark, path, ["name"])
    assert "InPandas" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == 3
