from pyspark.sql import functions as F

from ledgerlake.functions import encoding as enc


def test_base58_known_values(spark):
    rows = [(bytes([0, 0, 1]),), (bytes([1] * 32),), (bytes([0xFF] * 32),)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r[0] for r in df.select(enc.base58(F.col("b"))).collect()]
    assert got == ["112", "4vJ9JU1bJJE96FWSJKvHsmmFADCg4gpZQff4P3bkLKi", "JEKNVnkbo3jma5nREBBJCDoXFVeKkD56V3xKrvRmWxFG"]


def test_encode_account(spark):
    rows = [
        (bytes([2]) + bytes([0x11] * 32),),
        (b"chain.enterprise",),
        (b"short",),
        (b"",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "b binary")
    got = [r[0] for r in df.select(enc.encode_account(F.col("b"))).collect()]
    assert got == ["AmLdjx4ZpaHCv2qVxYPA5KqidJZbP6YzDnSDVDeGfEhKifjM9k68", "chain.enterprise", "short", "", ""]


def test_needs_resolution(spark):
    rows = [(b"chain.name",), (b"abc",), (b"x" * 12,), (b"x" * 13,), (b"",), (None,)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r[0] for r in df.select(enc.needs_resolution(F.col("b"))).collect()]
    assert got == [False, True, True, False, False, False]


def test_amount_digits_and_float(spark):
    big = 16777217000000000000000001
    rows = [(b"",), (None,), (bytes([1]) + bytes(8),), (big.to_bytes(11, "big"),), (bytes([0, 0, 5]),)]
    df = spark.createDataFrame(rows, "b binary").withColumn("d", enc.amount_digits(F.col("b")))
    got = df.select("d", enc.scaled_float(F.col("d")).alias("f")).collect()
    assert [r.d for r in got] == ["0", "0", "18446744073709551616", str(big), "5"]
    assert got[3].f == 16777218.0
    assert got[0].f == 0.0


def test_timestamp_floors_to_micros(spark):
    df = spark.createDataFrame([(1600000000123456789,)], "ns long")
    ts = df.select(F.unix_micros(enc.timestamp_from_ns(F.col("ns")))).collect()[0][0]
    assert ts == 1600000000123456


def test_type_name_and_cut(spark):
    df = spark.createDataFrame([(0,), (6,), (9,), (None,)], "t int")
    assert [r[0] for r in df.select(enc.type_name(F.col("t"))).collect()] == ["NORMAL", "DEPLOY", "9", ""]
    text = "é" * 30  # 60 bytes; the 50-byte cut falls on a character boundary
    odd = "a" + "é" * 30  # 61 bytes; the cut splits the 25th é
    df = spark.createDataFrame([(text,), (odd,)], "s string")
    got = [r[0] for r in df.select(enc.cut_utf8(F.col("s"), 50)).collect()]
    assert got[0] == "é" * 25
    assert got[1] == "a" + "é" * 24 + "�"


def test_base58_of_many_values_at_once_equals_one_by_one(spark):
    lengths = [1, 2, 3, 4, 5, 31, 32, 33, 37, 38, 64, 65]
    values = [bytes((i * 7 + at * (i + 3)) % 256 for at in range(n)) for n in lengths for i in range(60)]
    values += [b"\0" * zeros + b"\x01" * (32 - zeros) for zeros in range(33)] * 2 + [b"\xff" * 32, b"", None]
    rows = spark.createDataFrame(list(enumerate(values)), "at INT, raw BINARY").coalesce(1)
    found = {r.at: r.text for r in rows.select("at", enc.base58(F.col("raw")).alias("text")).collect()}
    assert found == {at: None if raw is None else enc._base58(raw) for at, raw in enumerate(values)}
