import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import jsondecode as jd
from ledgerlake.operators.tokens import decimals_byte


@pytest.mark.parametrize(
    "payload, expected",
    [
        (b'{"Name":"transfer","Args":["a","b"]}', ("transfer", True, ["a", "b"], True)),
        (b'{"name":"doIt"}', ("doIt", True, [], True)),
        (b'{"Name":"a","Name":"b"}', ("b", True, [], True)),
        (b'{"Name":5}', ("", False, [], False)),
        (b"{'Name':'a'}", ("", False, [], False)),
        (b'{"Name":"a"} x', ("", False, [], False)),
        (b'{"Name":"a"} {"Name":"b"}', ("", False, [], False)),
        (b"{}", ("", True, [], True)),
        (b"null", ("", False, [], False)),
        (b"", ("", False, [], False)),
        (None, ("", False, [], False)),
        (b'  {"Name":"v1createName","Args":[1]}  ', ("v1createName", True, [], False)),
        (b'{"Name":"x","Args":null}', ("x", True, [], True)),
        (b'{"NAME":"x","args":["q"]}', ("x", True, ["q"], True)),
        (b'{"Name":"caf\xff"}', ("caf�", True, [], True)),
        (b'{"Name":"x"}\xff', ("", False, [], False)),
        (b'{"Name":NaN}', ("", False, [], False)),
    ],
)
def test_call_payloads(payload, expected):
    assert jd._decode_call(payload) == expected


@pytest.mark.parametrize(
    "args, expected",
    [
        ('["a","b",{"_bignum":"2000000000000000000"}]', (None, "a", "b", "amount", "2000000000000000000", "")),
        ('["a","b","5"]', (None, "a", "b", "token", "1", "5")),
        ('["a","b",5]', (None, "a", "b", "other", "0", "")),
        ('["a","b",{"_bignum":"+007"}]', (None, "a", "b", "amount", "7", "")),
        ('["a","b",{"_bignum":"-0012"}]', (None, "a", "b", "amount", "-12", "")),
        ('["a","b",{"_bignum":"0x1f"}]', (None, "a", "b", "other", "0", "")),
        ('["a","b",{"_BIGNUM":"5"}]', (None, "a", "b", "other", "0", "")),
        ('["a","b"]', ("too_few_args", None, None, None, None, None)),
        ('[null,"b","6"]', ("bad_party", None, None, None, None, None)),
        ('{"a":1}', ("not_array", None, None, None, None, None)),
        ('["a","b",', ("bad_json", None, None, None, None, None)),
        (None, ("bad_json", None, None, None, None, None)),
    ],
)
def test_transfer_args(args, expected):
    raw = None if args is None else args.encode()
    assert jd._decode_transfer(raw) == expected


@pytest.mark.parametrize(
    "result, expected",
    [
        ('{"_bignum":"+007"}', (True, "bignum", "7")),
        ("null", (True, "raw", None)),
        ('"Token 1"', (True, "string", "Token 1")),
        ("18", (True, "raw", None)),
        ('{"a":1', (False, "invalid", "")),
        ('"x" trailing', (False, "invalid", "")),
    ],
)
def test_contract_results(result, expected):
    assert jd._decode_result(result.encode()) == expected


def test_decimals_wrap(spark):
    values = ["18", "300", "-1", "1.5", " 18 ", "", "+256", "9" * 80]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(decimals_byte(F.col("v"))).collect()]
    assert got == [18, 44, 255, 0, 0, 0, 0, int("9" * 80) % 256]


def test_udfs_on_spark(spark):
    df = spark.createDataFrame([(b'{"Name":"a","Args":["x"]}',), (None,)], "p binary")
    got = df.select(jd.decode_call(F.col("p")).alias("c")).select("c.*").collect()
    assert tuple(got[0]) == ("a", True, ["x"], True)
    assert tuple(got[1]) == ("", False, [], False)


def test_odd_payloads_through_spark(spark):
    # Made-up payloads: half a surrogate pair, and numbers longer than Python converts at once.
    long_digits = "9" * 5000
    rows = [
        (b'{"Name":"a\\ud800"}', '["x\\udc00","y",{"_bignum":"0%s"}]' % long_digits, long_digits),
        (b'{"Name":"b","n":%s}' % long_digits.encode(), "[]", '{"_bignum":"-000"}'),
    ]
    df = spark.createDataFrame(rows, "payload binary, args string, result string")
    got = df.select(
        jd.decode_call(F.col("payload")).alias("c"),
        jd.decode_transfer_args(F.col("args")).alias("t"),
        jd.decode_result(F.col("result")).alias("r"),
    ).collect()
    assert [(g.c.call_name, g.c.name_ok) for g in got] == [("a�", True), ("b", True)]
    assert (got[0].t.sender, got[0].t.digits) == ("x�", long_digits)
    assert (got[0].r.ok, got[0].r.kind) == (True, "raw")
    assert (got[1].r.kind, got[1].r.text) == ("bignum", "0")


def test_decimals_of_long_and_odd_numbers(spark):
    values = {"123456789": 21, "1000000001": 1, "18\n": 0, "-1": 255, "18": 18, "": 0, "x": 0}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.d for r in df.select("v", decimals_byte(F.col("v")).alias("d")).collect()} == values


def test_digits_of_long_amounts():
    from ledgerlake.functions.encoding import _digits

    raw = bytes(range(1, 201)) * 10
    digits, number = _digits(raw), 0
    for i in range(0, len(digits), 1000):
        part = digits[i : i + 1000]
        number = number * 10 ** len(part) + int(part)
    assert number == int.from_bytes(raw, "big")
