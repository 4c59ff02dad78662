from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.wire import block_size


def _header(no, ts):
    return (None, None, no, ts, None, None, None, None, None, None, None, None)


def test_block_sizes_match_hand_encoding(spark):
    tx_body = (None, bytes(33), None, None, bytes(200), None, None, 5, None, None)
    rows = [
        (bytes(32), _header(300, 1600000000123456789), ([],)),
        (bytes(32), _header(300, 1600000000123456789), ([(bytes(32), tx_body)],)),
        (bytes(32), _header(300, 1600000000123456789), None),
    ]
    df = spark.createDataFrame(rows, schemas.BLOCKS)
    got = [r[0] for r in df.select(block_size()).collect()]
    # 34 (hash) + 15 (header) + 2 (empty body) = 51; a body holding one
    # 277-byte tx costs 1 + 2 + 280 = 283 instead.
    assert got[0] == 51
    assert got[1] == 332
    # A NULL body is absent and costs nothing.
    assert got[2] == 49


def test_varint_lengths(spark):
    from ledgerlake.functions.wire import _varint

    df = spark.createDataFrame([(0,), (127,), (128,), (16383,), (16384,), (-1,), (2**62,)], "x long")
    got = [r[0] for r in df.select(F.expr(_varint("x"))).collect()]
    assert got == [1, 1, 2, 2, 3, 10, 9]
