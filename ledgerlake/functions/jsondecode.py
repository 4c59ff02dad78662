"""Strict JSON decoding of payloads, event arguments and contract results.

Spark's JSON readers are lenient in ways that change results here:
``try_parse_json`` accepts trailing text after a value, and ``from_json`` /
``get_json_object`` turn numbers into strings and accept single quotes.  The
ledger's rules are strict (exactly one JSON value, only white space around
it, keys of call objects matched without regard to case, the last duplicate
key winning), so these three decoders run as Arrow-batched pandas UDFs around
Python's standard parser.  Each returns a small struct; all routing and text
assembly around them stays in JVM expressions.

Inputs are passed as binary so that bytes which are not valid UTF-8 reach the
decoder untouched: inside a JSON string each such byte becomes U+FFFD, and
anywhere else it makes the text invalid.
"""

from __future__ import annotations

import codecs
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _replace_each_byte(error: UnicodeDecodeError):
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("ledgerlake_each_byte", _replace_each_byte)

_SIGNED_DIGITS = re.compile(r"[+-]?[0-9]+")


class _Object(list):
    """A JSON object kept as its (key, value) pairs, in text order."""


def _reject_constant(name: str):
    raise ValueError(name)


# No rule looks at a plain number's value, so integers of any length are only recognised.
_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_constant=_reject_constant, parse_int=len)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _valid(text: str) -> str:
    """``text`` with U+FFFD for escaped halves of a surrogate pair, which no encoding can hold."""
    return _LONE_SURROGATE.sub("\ufffd", text)


def _text(raw) -> str:
    return bytes(raw).decode("utf-8", errors="ledgerlake_each_byte")


def _loads(raw):
    """(True, value) for exactly one JSON value with only white space around it."""
    if raw is None:
        return False, None
    try:
        return True, _DECODER.decode(_text(raw))
    except (ValueError, RecursionError):
        return False, None


def _last(pairs: _Object, key: str, fold: bool):
    """Value of the last occurrence of ``key``; ``None`` when absent."""
    found = None
    for name, value in pairs:
        if (name.casefold() == key.casefold()) if fold else (name == key):
            found = value
    return found


def _bignum_digits(value):
    """Digits of a valid ``{"_bignum": "<signed decimal>"}`` object, else None."""
    if not isinstance(value, _Object):
        return None
    text = _last(value, "_bignum", fold=False)
    if isinstance(text, str) and _SIGNED_DIGITS.fullmatch(text):
        digits = text.lstrip("+-").lstrip("0") or "0"
        return f"-{digits}" if text[0] == "-" and digits != "0" else digits
    return None


CALL_TYPE = T.StructType(
    [
        T.StructField("call_name", T.StringType()),
        T.StructField("name_ok", T.BooleanType()),
        T.StructField("args", T.ArrayType(T.StringType())),
        T.StructField("args_ok", T.BooleanType()),
    ]
)


def _decode_call(raw):
    ok, value = _loads(raw)
    if not ok or not isinstance(value, _Object):
        return "", False, [], False
    name = _last(value, "Name", fold=True)
    if name is not None and not isinstance(name, str):
        return "", False, [], False
    args = _last(value, "Args", fold=True)
    if args is None:
        return _valid(name or ""), True, [], True
    if isinstance(args, list) and not isinstance(args, _Object) and all(isinstance(a, str) for a in args):
        return _valid(name or ""), True, [_valid(a) for a in args], True
    return _valid(name or ""), True, [], False


@F.pandas_udf(CALL_TYPE)
def _decode_call_udf(payloads: pd.Series) -> pd.DataFrame:
    rows = [_decode_call(raw) for raw in payloads]
    return pd.DataFrame(rows, columns=["call_name", "name_ok", "args", "args_ok"])


def decode_call(payload: Column) -> Column:
    """Struct of call_name, name_ok, args, args_ok for a binary call payload.

    name_ok: the payload is one JSON object whose ``Name`` (any case, last
    duplicate) is a string, null or missing.  args_ok: also ``Args`` is an
    array of strings, null or missing.
    """
    return _decode_call_udf(payload)


TRANSFER_TYPE = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("digits", T.StringType()),
        T.StructField("token_id", T.StringType()),
    ]
)


def _decode_transfer(raw):
    ok, value = _loads(raw)
    if not ok:
        return "bad_json", None, None, None, None, None
    if not isinstance(value, list) or isinstance(value, _Object):
        return "not_array", None, None, None, None, None
    if len(value) < 3:
        return "too_few_args", None, None, None, None, None
    sender, receiver, third = value[0], value[1], value[2]
    if not isinstance(sender, str) or not isinstance(receiver, str):
        return "bad_party", None, None, None, None, None
    sender, receiver = _valid(sender), _valid(receiver)
    if isinstance(third, str):
        return None, sender, receiver, "token", "1", _valid(third)
    digits = _bignum_digits(third)
    if digits is not None:
        return None, sender, receiver, "amount", digits, ""
    return None, sender, receiver, "other", "0", ""


@F.pandas_udf(TRANSFER_TYPE)
def _decode_transfer_udf(args: pd.Series) -> pd.DataFrame:
    rows = [_decode_transfer(raw) for raw in args]
    return pd.DataFrame(rows, columns=["reason", "sender", "receiver", "kind", "digits", "token_id"])


def decode_transfer_args(json_args: Column) -> Column:
    """Decode a transfer event's JSON arguments ``[from, to, amount-or-token]``.

    ``reason`` is NULL for a usable event, else the first failing rule:
    bad_json, not_array, too_few_args, bad_party.  ``kind`` is ``token`` for a
    string third argument, ``amount`` for a valid big number, ``other`` else.
    """
    return _decode_transfer_udf(json_args.cast("binary"))


RESULT_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def _decode_result(raw):
    ok, value = _loads(raw)
    if not ok:
        return False, "invalid", ""
    if isinstance(value, str):
        return True, "string", _valid(value)
    digits = _bignum_digits(value)
    if digits is not None:
        return True, "bignum", digits
    return True, "raw", None


@F.pandas_udf(RESULT_TYPE)
def _decode_result_udf(results: pd.Series) -> pd.DataFrame:
    rows = [_decode_result(raw) for raw in results]
    return pd.DataFrame(rows, columns=["ok", "kind", "text"])


def decode_result(result_json: Column) -> Column:
    """Struct of ok, kind (string, bignum, raw, invalid) and decoded text."""
    return _decode_result_udf(result_json.cast("binary"))
