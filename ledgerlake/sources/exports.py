"""Readers for the exported ledger tables.

An export folder holds one Parquet dataset per table (``blocks.parquet``,
``receipts.parquet`` ...).  Every reader applies the fixed schema from
:mod:`ledgerlake.schemas` instead of inferring one, and every filter is
written on plain columns so Catalyst pushes it into the Parquet scan.

Exports are dirty: identical rows can be delivered more than once.  The
``distinct_*`` helpers remove such copies on the columns that identify a
row; since the copies are identical, which one is kept does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table with its fixed schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


def height_in_range(height: Column, lo: int = 0, hi: int = -1) -> Column:
    """``lo <= height <= hi``; ``hi = -1`` means no upper end."""
    cond = height >= F.lit(lo)
    if hi is not None and hi >= 0:
        cond = cond & (height <= F.lit(hi))
    return cond


def read_blocks(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = -1, name: str = "blocks") -> DataFrame:
    """Blocks with ``lo <= header.block_no <= hi`` (``hi = -1``: unbounded).

    The height predicate is on a nested field; Parquet nested predicate
    pushdown lets the scan skip row groups outside the range.
    """
    df = read_export(spark, data_dir, name)
    return df.filter(height_in_range(F.col("header.block_no"), lo, hi))


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block hash (repeated deliveries of a block are identical)."""
    return blocks.dropDuplicates(["hash"])


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.dropDuplicates(["block_hash", "tx_hash"])


def distinct_events(events: DataFrame) -> DataFrame:
    """Dealt out by block, so that numbering the events of a block takes no shuffle of its own."""
    return events.repartition("block_hash").dropDuplicates(["block_hash", "tx_hash", "event_idx"])


def distinct_name_states(states: DataFrame) -> DataFrame:
    return states.dropDuplicates(["name", "block_no", "seq"])


def distinct_contract_results(results: DataFrame) -> DataFrame:
    return results.dropDuplicates(["contract_address", "function"])


def surviving_blocks(arrivals: DataFrame, survivors: DataFrame) -> DataFrame:
    """The arrivals whose ``seq`` is among ``survivors``, as blocks."""
    return arrivals.dropDuplicates(["seq"]).join(survivors.select("seq"), "seq", "left_semi").drop("seq")


def settled_blocks(arrivals: DataFrame, alive: DataFrame, exported: DataFrame | None = None) -> DataFrame:
    """The arrivals whose ``seq`` is in ``alive``, and exported blocks at heights (``h``) that it lacks.

    Copies stay: a derivation removes them when rows are narrow.  With ``alive`` sent to all tasks, blocks
    are neither shuffled nor stored.
    """
    blocks = arrivals.join(alive.select("seq"), "seq", "left_semi").select("hash", "header", "body")
    if exported is None:
        return blocks
    covered = alive.select(F.col("h").alias("covered"))
    return blocks.unionByName(exported.join(covered, exported["header.block_no"] == covered["covered"], "left_anti"))


class Sources:
    """The side tables a derivation needs, read once and de-duplicated.

    ``lo``/``hi`` limit the height-keyed side tables (receipts and events) to
    the block range being derived, which prunes the largest table at the scan.
    Copies of a row are identical, so ``only`` filters before they are removed
    and reaches the scan too.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lo: int = 0, hi: int = -1):
        self.spark = spark
        self.data_dir = data_dir
        self.lo = lo
        self.hi = hi

    def receipts(self, only: Column | None = None, lo: int | None = None, hi: int | None = None) -> DataFrame:
        df = read_export(self.spark, self.data_dir, "receipts")
        df = df.filter(height_in_range(F.col("block_no"), self.lo if lo is None else lo, self.hi if hi is None else hi))
        return distinct_receipts(df if only is None else df.where(only))

    def events(self, only: Column | None = None, lo: int | None = None, hi: int | None = None) -> DataFrame:
        df = read_export(self.spark, self.data_dir, "contract_events")
        df = df.filter(height_in_range(F.col("block_no"), self.lo if lo is None else lo, self.hi if hi is None else hi))
        return distinct_events(df if only is None else df.where(only))

    def name_states(self, hi: int | None = None) -> DataFrame:
        # Name resolution needs the whole history up to the top of the range.
        df = read_export(self.spark, self.data_dir, "name_states")
        top = self.hi if hi is None else hi
        if top is not None and top >= 0:
            df = df.filter(F.col("block_no") <= F.lit(top))
        return distinct_name_states(df)

    def contract_results(self) -> DataFrame:
        return distinct_contract_results(read_export(self.spark, self.data_dir, "contract_results"))

    def blocks(self, lo: int | None = None, hi: int | None = None) -> DataFrame:
        """Exported blocks as delivered, copies included."""
        return read_blocks(self.spark, self.data_dir, self.lo if lo is None else lo, self.hi if hi is None else hi)


class NoSources(Sources):
    """Side tables without rows, for a chain that was exported as blocks only."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "")

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], schemas.INPUTS[name])

    def receipts(self, only: Column | None = None, lo: int | None = None, hi: int | None = None) -> DataFrame:
        return self._empty("receipts")

    def events(self, only: Column | None = None, lo: int | None = None, hi: int | None = None) -> DataFrame:
        return self._empty("contract_events")

    def name_states(self, hi: int | None = None) -> DataFrame:
        return self._empty("name_states")

    def contract_results(self) -> DataFrame:
        return self._empty("contract_results")
