import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.transactions import classify
from ledgerlake.functions.jsondecode import decode_call

CASES = [
    # type, recipient, payload, category, method
    (2, None, b"code", "redeploy", ""),
    (6, None, None, "", ""),
    (6, None, b"balanceOf transfer symbol", "deploy", ""),
    (5, b"x" * 33, b'{"name":"doIt"}', "call", "doIt"),
    (5, b"x" * 33, b'{"Name":"a","Name":"b"}', "call", "b"),
    (5, b"x" * 33, b'{"Name":5}', "payload", ""),
    (5, b"x" * 33, b"{}", "payload", ""),
    (5, b"x" * 33, b'{"Name":"' + b"A" * 60 + b'"}', "call", "A" * 50),
    (1, b"chain.system", b'{"Name":"v1Unstake"}', "staking", "v1unstake"),
    (1, b"chain.system", b'{"Name":"v1voteBP"}', "voting", "v1votebp"),
    (1, b"chain.system", b'{"Name":"v1other"}', "system", "v1other"),
    (1, b"chain.name", b'{"Name":"v1createName","Args":[1]}', "namecreate", "v1createname"),
    (1, b"chain.name", b'{"Name":"v1updateName","Args":["a"]}', "nameupdate", "v1updatename"),
    (1, b"chain.name", b"not json", "name", ""),
    (0, b"chain.name", b'{"Name":"v1createName","Args":["a"]}', "namecreate", "v1createname"),
    (1, b"chain.enterprise", b'{"Name":"appendAdmin"}', "enterprise", "appendadmin"),
    (1, b"chain.enterprise", b'{"Name":"appendConf"}', "conf", "appendconf"),
    (1, b"chain.enterprise", b'{"Name":"changeCluster"}', "cluster", "changecluster"),
    (1, b"chain.vault", None, "governance", ""),
    (4, b"name1", b"memo", "payload", ""),
    (4, b"y" * 33, None, "", ""),
]


def test_first_match_classification(spark):
    df = spark.createDataFrame([c[:3] for c in CASES], "type int, recipient binary, payload binary")
    df = df.withColumn("call", decode_call(F.col("payload")))
    category, method = classify(F.col("type"), F.col("recipient"), F.col("payload"), F.col("call.call_name"))
    got = [(r[0], r[1]) for r in df.select(category, method).collect()]
    assert got == [(c[3], c[4]) for c in CASES]
