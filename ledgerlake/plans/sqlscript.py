"""Derived tables as SQL scripts that a MariaDB server can load, without a connection to it.

A script folder holds ``create``, one file that creates the tables, and a folder of files
for each table.  Every statement is a line of its own.  Each file sets the
character set by itself, so ``cat create/part* tx/part* | mariadb database`` loads a table, and files can be
loaded side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.plans.store import FIRST_WRITE_WINS

# Backslashes in texts must be escapes, whatever mode the server runs in.
SESSION = "SET NAMES utf8mb4, sql_mode = 'STRICT_ALL_TABLES';"
# Collation without padding: ids that differ in letter case or trailing spaces are different.
TEXT = "LONGTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_nopad_bin"
COLUMN_TYPES = {"string": TEXT, "bigint": "BIGINT", "smallint": "SMALLINT", "float": "DOUBLE", "timestamp": "DATETIME(6)"}
# What a text literal writes for the characters that would end it or its line.
ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\0": "\\0", "\x1a": "\\Z"}
CHARACTERS = {code[1]: character for character, code in ESCAPES.items()}
LARGEST_FLOAT = "3.4028235E38"
# A statement ends at so many rows or characters; servers refuse statements of more than 16 MB by default.
STATEMENT_ROWS, STATEMENT_LENGTH = 1000, 1_000_000


def create_statement(table: str) -> str:
    """The table with a type for each column that holds all of its values, and unique ids of any length."""
    fields = T.StructType.fromDDL(schemas.OUTPUTS[table])
    columns = [f"`{f.name}` {COLUMN_TYPES[f.dataType.simpleString()]}{' NOT NULL' * (f.name == 'id')}" for f in fields]
    return f"CREATE TABLE IF NOT EXISTS `{table}` ({', '.join(columns)}, UNIQUE (`id`));"


def insert_verb(table: str) -> str:
    return "INSERT IGNORE" if table in FIRST_WRITE_WINS else "REPLACE"


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC, whatever the session's time zone."""
    micros, day = F.unix_micros(ts), 86_400_000_000
    rest = F.pmod(micros, F.lit(day))
    date = F.date_from_unix_date(F.floor(micros / F.lit(day)).cast("int")).cast("string")
    part = lambda unit, most: F.floor(rest / unit) % most
    clock = F.format_string("%02d:%02d:%02d.%06d", part(3_600_000_000, 24), part(60_000_000, 60), part(1_000_000, 60), rest % 1_000_000)
    return F.concat_ws(" ", date, clock)


def literal(name: str, kind: T.DataType) -> Column:
    """A column's values as SQL literals."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        for character, code in ESCAPES.items():
            value = F.replace(value, F.lit(character), F.lit(code))
        text = F.concat(F.lit("'"), value, F.lit("'"))
    elif isinstance(kind, T.TimestampType):
        text = F.when(value.isNotNull(), F.concat(F.lit("'"), utc_text(value), F.lit("'")))
    elif isinstance(kind, T.FloatType):
        text = F.when(value == float("inf"), F.lit(LARGEST_FLOAT)).otherwise(value.cast("string"))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def statements(table: str, rows: DataFrame) -> DataFrame:
    """``value``: insert statements of several rows each, after one that sets up the session."""
    names = ", ".join(f"`{f.name}`" for f in rows.schema)
    head = f"{insert_verb(table)} INTO `{table}` ({names}) VALUES "
    tuples = rows.select(F.concat(F.lit("("), F.concat_ws(", ", *[literal(f.name, f.dataType) for f in rows.schema]), F.lit(")")).alias("value"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, length, lines = [], 0, [SESSION]
        for batch in batches:
            for row in batch["value"]:
                waiting.append(row)
                length += len(row)
                if len(waiting) == STATEMENT_ROWS or length > STATEMENT_LENGTH:
                    lines.append(head + ", ".join(waiting) + ";")
                    yield pd.DataFrame({"value": lines})
                    waiting, length, lines = [], 0, []
        if waiting:
            yield pd.DataFrame({"value": [*lines, head + ", ".join(waiting) + ";"]})

    return tuples.mapInPandas(gather, "value string")


def write_scripts(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> None:
    created = "\n".join([SESSION, *map(create_statement, tables)])
    spark.createDataFrame([(created,)], "value string").coalesce(1).write.text(f"{path}/create")
    for table, rows in tables.items():
        statements(table, rows).write.text(f"{path}/{table}")


_HEAD = re.compile(r"(INSERT IGNORE|REPLACE) INTO `(\w+)` \((.*?)\) VALUES ")
_VALUE = re.compile(r"'((?:[^'\\]|\\.)*)'|([^'(), ;]+)|\)")
_ESCAPE = re.compile(r"\\(.)")


def parse_statement(line: str) -> Iterator[tuple[str, str, list[str | None]]]:
    """Table, verb and values of each row of an insert statement; nothing for other statements."""
    head = _HEAD.match(line)
    values: list[str | None] = []
    for found in _VALUE.finditer(line, head.end()) if head else ():
        if found[1] is not None:
            values.append(_ESCAPE.sub(lambda m: CHARACTERS[m[1]], found[1]))
        elif found[2]:
            values.append(None if found[2] == "NULL" else found[2])
        else:
            yield head[2], head[1], values
            values = []


def read_scripts(spark: SparkSession, path: str, tables: list[str]) -> DataFrame:
    """``table, action, values``: the rows of the scripts, with escapes undone.

    Statements can be a megabyte long.  An RDD hands them to Python a few megabytes at a time, where a
    pandas function would get thousands of statements at once, that is, whole files.
    """
    lines = spark.read.text([f"{path}/{table}" for table in tables]).rdd
    rows = lines.flatMap(lambda line: parse_statement(line.value))
    return spark.createDataFrame(rows, "table string, action string, values array<string>", verifySchema=False)
