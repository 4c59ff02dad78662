"""Storage of the five derived tables as partitioned Parquet catalog tables.

A :class:`TableStore` is one catalog database holding ``block``, ``tx``,
``name``, ``token`` and ``token_transfer``, each partitioned by
``bucket = height div bucket_size``.

An id can be stored at several heights, since a transaction may come back in a
later block.  :meth:`TableStore.add` appends such rows as versions of the id and
rewrites nothing.  Reads show one version by the table's rule:

* ``block`` and ``tx``: the one at the lowest height;
* ``name``, ``token`` and ``token_transfer``: the one at the highest height.

So when a fork undoes the height of the version shown, the next one takes its
place.  Few ids have several versions.  An index of ids, partitioned by their hash, finds them
when they are written, and a small table keeps them, so a read compares versions of those ids only.

Rows are only ever removed by rewriting whole buckets with dynamic partition
overwrite, and buckets left without rows are dropped with
``ALTER TABLE ... DROP PARTITION`` (dynamic overwrite never touches a
partition it writes no rows to).  Data read from a table and written back to
it is first cut from its lineage with ``checkpoint()``, in the shared
checkpoint folder.  :meth:`TableStore.replace` is repeatable: running it again with the
same input leaves the tables as they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.session import checkpoint_root

# Heights per stored partition.
DEFAULT_BUCKET_SIZE = 10_000

FIRST_WRITE_WINS = {"block", "tx"}

# Tables whose id fixes the row's height (a block hash commits to its header),
# so a stored row with the same id can only sit in the same bucket.
HEIGHT_FIXED_BY_ID = {"block"}

# Parts of the id index, and for how many ids at most a write looks them up one by one.  Such a
# write reads only the parts its ids fall in, and only files whose Bloom filters may hold one.
ID_SLOTS = 16
LOOKUP_IDS = 500


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Another value of a setting for a while."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Replace only those partitions of a table that ``rows`` has rows for."""
    with setting(rows.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(table, overwrite=True)


@dataclass
class TableStore:
    spark: SparkSession
    database: str
    location: str
    bucket_size: int = DEFAULT_BUCKET_SIZE
    prefix: str = ""  # keeps the tables of several chains apart in one database

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{self.prefix}{table}`"

    # -- creation -----------------------------------------------------------------
    def create(self) -> "TableStore":
        """Create the database, the five tables and the id index, or reuse existing ones."""
        checkpoint_root(self.spark)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        for table, ddl in schemas.OUTPUTS.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({ddl}, load STRING, bucket BIGINT) "
                f"USING parquet PARTITIONED BY (bucket)"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified('ids')} (id STRING, height BIGINT, table STRING, slot INT) "
            f"USING parquet OPTIONS ('parquet.bloom.filter.enabled#id' 'true') PARTITIONED BY (table, slot)"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified('repeated_ids')} (id STRING, table STRING) "
            f"USING parquet PARTITIONED BY (table)"
        )
        return self

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.database)

    def drop(self) -> None:
        """Drop the database and the tables this store created."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")

    # -- reads --------------------------------------------------------------------
    def stored(self, table: str) -> DataFrame:
        """Every stored version, with its ``bucket`` and the ``load`` that wrote it."""
        return self.spark.table(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """One row per id.  Only ids known to have several versions are compared."""
        return self._shown(table).drop("load", "bucket")

    def _shown(self, table: str) -> DataFrame:
        rows = self.stored(table)
        if not self._parts_of("repeated_ids", table):
            return rows
        repeated = self.spark.table(self.qualified("repeated_ids")).where(F.col("table") == table).select("id").distinct()
        height = F.col(schemas.HEIGHT_COLUMN[table]).alias("_height")
        versions = rows.select("id", height, "load").join(repeated, "id", "left_semi")
        version = F.struct("_height", "load")
        best = (F.min if table in FIRST_WRITE_WINS else F.max)(version).alias("best")
        hidden = versions.join(versions.groupBy("id").agg(best), "id").where(version != F.col("best"))
        hidden = hidden.select(F.col("id").alias("_id"), "_height", F.col("load").alias("_load")).distinct()
        same = (F.col("id") == F.col("_id")) & (F.col(schemas.HEIGHT_COLUMN[table]) == F.col("_height")) & (F.col("load") == F.col("_load"))
        return rows.join(hidden, same, "left_anti")

    def read_range(self, table: str, lo: int = 0, hi: int = -1) -> DataFrame:
        """Rows with ``lo <= height <= hi`` (``hi = -1``: no upper end).

        The bucket predicate is added next to the height predicate: Catalyst
        cannot derive one from the other, and only the bucket predicate
        prunes partitions before any file is listed or opened.
        """
        height = F.col(schemas.HEIGHT_COLUMN[table])
        bucket = F.col("bucket")
        cond = (height >= F.lit(lo)) & (bucket >= F.lit(lo // self.bucket_size))
        if hi is not None and hi >= 0:
            cond = cond & (height <= F.lit(hi)) & (bucket <= F.lit(hi // self.bucket_size))
        return self._shown(table).where(cond).drop("load", "bucket")

    def count(self, table: str) -> int:
        return self.read(table).count()

    def counts(self) -> dict[str, int]:
        return {t: self.count(t) for t in schemas.TABLES}

    def heights(self) -> DataFrame:
        """Stored block heights (only the height column is scanned)."""
        return self.stored("block").select(F.col("no").alias("h"))

    def partitions(self, table: str) -> list[int]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return sorted(int(r[0].split("=", 1)[1]) for r in rows)

    def _parts_of(self, index: str, table: str) -> bool:
        """Whether an index holds anything about a table; only the catalog is asked."""
        return bool(self.spark.sql(f"SHOW PARTITIONS {self.qualified(index)} PARTITION (table='{table}')").head(1))

    # -- writes -------------------------------------------------------------------
    def _with_bucket(self, table: str, df: DataFrame, load: str) -> DataFrame:
        height = schemas.HEIGHT_COLUMN[table]
        cols = [c.split(" ")[0].strip("`") for c in _ddl_columns(schemas.OUTPUTS[table])]
        bucket = F.floor(F.col(height) / F.lit(self.bucket_size)).cast("long")
        return df.select(*[F.col(c) for c in cols], F.lit(load).alias("load"), bucket.alias("bucket"))

    def _refresh(self, table: str) -> None:
        """Drop this session's cached file listing of ``table`` after a change.

        A streaming micro-batch writes through its own session, so the store's
        session must forget what it listed before, or a later rewrite of a
        bucket would work from the old files and lose the new rows.
        """
        self.spark.catalog.refreshTable(self.qualified(table))

    def _drop_bucket(self, table: str, bucket: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS PARTITION (bucket={int(bucket)})")
        self._refresh(table)

    def add(self, table: str, rows: DataFrame) -> None:
        """Append ``rows``, one for each id, as versions of their ids; see :meth:`add_tables`."""
        self.add_tables({table: rows})

    def add_tables(
        self, tables: dict[str, DataFrame], observations: dict[str, Observation] | None = None, after: Callable[[str], None] | None = None
    ) -> None:
        """Append rows to several tables, in the order given.  They are written once, and no stored row is.

        Each bucket's rows are gathered before they are written, and large buckets are split.  An
        observation counts a table's rows during the write, and ``after`` is called with each table's name when it is written.
        Rows that are stored already must be deleted first; :meth:`replace` does that.
        """
        loads: dict[str, str] = {}
        for table, rows in tables.items():
            if table in HEIGHT_FIXED_BY_ID:
                # Such rows come last and tell that all others are complete, their index included.
                self._index_ids(loads)
                loads = {}
            load = _new_load()
            new = self._with_bucket(table, rows, load)
            if observations:
                new = new.observe(observations[table], F.count(F.lit(1)).alias("rows"))
            new.hint("rebalance", "bucket").write.insertInto(self.qualified(table), overwrite=False)
            self._refresh(table)
            if table not in HEIGHT_FIXED_BY_ID:
                loads[table] = load
            if after is not None:
                after(table)
        self._index_ids(loads)

    def _index_ids(self, loads: dict[str, str]) -> None:
        """Note the ids that a load wrote to each table, and those of them that are stored at other heights too.

        Ids of undone heights stay in the index.  They only make reads compare the versions of an id that has one.
        """
        if not loads:
            return
        slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS)).cast("int").alias("slot")
        parts = []
        for table, load in loads.items():
            height = F.col(schemas.HEIGHT_COLUMN[table]).alias("height")
            parts.append(self.stored(table).where(F.col("load") == load).select("id", height, F.lit(table).alias("table"), slot))
        new = reduce(DataFrame.union, parts)
        known = self.spark.table(self.qualified("ids")).where(F.col("table").isin(*loads))
        few = new.select("id", "slot").limit(LOOKUP_IDS + 1).collect()
        if not few:
            return
        if len(few) <= LOOKUP_IDS:
            known = known.where(F.col("slot").isin({r["slot"] for r in few}) & F.col("id").isin({r["id"] for r in few}))
        known = known.select("id", "table", F.col("height").alias("_height"))
        again = new.join(known, ["id", "table"]).where(F.col("height") != F.col("_height")).select("id", "table").distinct()
        # A filter on many ids is only tested against each file's Bloom filters if this allows so many.
        with setting(self.spark, "spark.sql.parquet.pushdown.inFilterThreshold", str(LOOKUP_IDS)):
            again.write.insertInto(self.qualified("repeated_ids"), overwrite=False)
        self._refresh("repeated_ids")
        new.hint("rebalance", "table", "slot").write.insertInto(self.qualified("ids"), overwrite=False)
        self._refresh("ids")

    def _overwrite_buckets(self, table: str, rows: DataFrame, buckets: list[int]) -> None:
        """Replace exactly ``buckets`` of ``table`` with ``rows`` (already bucketed)."""
        if not buckets:
            return
        frozen = rows.checkpoint(eager=True)
        written = {r[0] for r in frozen.select("bucket").distinct().collect()}
        if written:
            overwrite_partitions(frozen, self.qualified(table))
            self._refresh(table)
        existing = set(self.partitions(table))
        for b in sorted(set(buckets) - written):
            if b in existing:
                self._drop_bucket(table, b)

    def insert_if_absent(
        self, table: str, rows: DataFrame, order: list[str] | None = None
    ) -> DataFrame:
        """Append rows whose id is not stored yet; the first row per id (by ``order``) wins.

        Returns ``(id, conflicts)`` for ids with rows that were not written,
        because the id was already stored or an earlier row of ``rows`` had
        it, so a caller can report them and go on.
        """
        cols = list(rows.columns)
        order_col = F.struct(*[F.col(c) for c in order]) if order else F.struct(F.lit(0))
        first = (
            rows.withColumn("_order", order_col)
            .groupBy("id")
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("_order")).alias("r"), F.count(F.lit(1)).alias("_n"))
        )
        stored = self.stored(table)
        if table in HEIGHT_FIXED_BY_ID:
            # Look up only the buckets the new rows fall in, not every stored id.
            first = first.checkpoint(eager=True)
            height = F.col(f"r.{schemas.HEIGHT_COLUMN[table]}")
            bucket = F.floor(height / F.lit(self.bucket_size)).cast("long")
            buckets = [r[0] for r in first.select(bucket.alias("b")).distinct().collect() if r[0] is not None]
            stored = stored.where(F.col("bucket").isin(buckets))
        stored = stored.select("id")
        first = first.join(stored.withColumn("_stored", F.lit(True)), "id", "left").checkpoint(eager=True)
        fresh = first.where(F.col("_stored").isNull()).select("r.*")
        self.add(table, fresh)
        conflicts = F.col("_n") - F.when(F.col("_stored").isNull(), F.lit(1)).otherwise(F.lit(0))
        return first.select("id", conflicts.alias("conflicts")).where(F.col("conflicts") > 0)

    def upsert(
        self, table: str, rows: DataFrame, order: list[str] | None = None, compare_stored: bool = True
    ) -> None:
        """Write rows so that the last row per id replaces any stored one, at whatever height.

        Without ``order`` the last write wins.  With ``order`` (for example the
        height), a new row replaces a stored row of the same id only when its
        order is at least the stored one's, so replaying older input never
        overwrites newer rows; ``compare_stored=False`` orders only the new
        rows among themselves (pure last-write-wins across writes).
        """
        cols = list(rows.columns)
        order_col = F.struct(*[F.col(c) for c in order]) if order else F.struct(F.lit(0))
        last = (
            rows.withColumn("_order", order_col)
            .groupBy("id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols], F.col("_order").alias("_o")), F.col("_order")).alias("r"))
            .select("r.*")
        )
        stored = self.stored(table)
        if order and compare_stored:
            stored_order = stored.select("id", F.struct(*[F.col(c) for c in order]).alias("_so"))
            last = last.join(stored_order, "id", "left").where(F.col("_so").isNull() | (F.col("_o") >= F.col("_so")))
        load = _new_load()
        new = self._with_bucket(table, last, load).checkpoint(eager=True)
        replaced_buckets = stored.join(new.select("id"), "id", "left_semi").select("bucket")
        buckets = sorted({r[0] for r in new.select("bucket").union(replaced_buckets).distinct().collect()})
        if not buckets:
            return
        kept = stored.where(F.col("bucket").isin(buckets)).join(new.select("id"), "id", "left_anti")
        self._overwrite_buckets(table, kept.unionByName(new), buckets)
        if table not in HEIGHT_FIXED_BY_ID:
            self._index_ids({table: load})

    def delete_heights(self, lo: int, hi: int = -1, report: bool = True, among: DataFrame | None = None) -> dict[str, tuple[int, int]]:
        """Delete every row with ``lo <= height <= hi`` (``hi = -1``: no upper end).

        Buckets entirely inside the range are dropped; buckets that straddle an
        end are rewritten with their surviving rows, if any row of theirs goes, and dropped when none
        survive.  Only the touched buckets are read.  With ``among`` (one column, ``height``), only
        these heights of the range are deleted.  With ``report``, returns
        ``{table: (deleted, remaining)}``, in rows that reads show.
        """
        touched = {t: self._touched(t, lo, hi) for t in schemas.TABLES}
        before = {t: self.count(t) for t in schemas.TABLES} if report else {}
        last = None if hi is None or hi < 0 else hi
        whole = lambda b: among is None and b * self.bucket_size >= lo and (last is None or (b + 1) * self.bucket_size - 1 <= last)
        going = self._rows_in(lo, last, {t: [b for b in found if not whole(b)] for t, found in touched.items()}, among)
        for table in schemas.TABLES:
            for b in filter(whole, touched[table]):
                self._drop_bucket(table, b)
            partial = [b for b in touched[table] if (table, b) in going]
            if partial:
                rows = self.stored(table).where(F.col("bucket").isin(partial))
                if among is None:
                    kept = rows.where(~self._in_range(table, lo, last))
                else:
                    kept = rows.join(among, F.col(schemas.HEIGHT_COLUMN[table]) == F.col("height"), "left_anti")
                self._overwrite_buckets(table, kept, partial)
        return {t: (n - self.count(t), self.count(t)) for t, n in before.items()}

    def _in_range(self, table: str, lo: int, last: int | None):
        height = F.col(schemas.HEIGHT_COLUMN[table])
        return height >= lo if last is None else height.between(lo, last)

    def _touched(self, table: str, lo: int, hi: int) -> list[int]:
        top = None if hi is None or hi < 0 else hi // self.bucket_size
        return [b for b in self.partitions(table) if b >= lo // self.bucket_size and (top is None or b <= top)]

    def _rows_in(self, lo: int, last: int | None, buckets: dict[str, list[int]], among: DataFrame | None) -> set[tuple[str, int]]:
        """Which of the buckets of each table hold a row to delete.  Only heights are read, in one job for all tables."""
        parts = []
        for table, some in buckets.items():
            if some:
                rows = self.stored(table).where(F.col("bucket").isin(some) & self._in_range(table, lo, last))
                if among is not None:
                    rows = rows.join(among, F.col(schemas.HEIGHT_COLUMN[table]) == F.col("height"), "left_semi")
                parts.append(rows.select(F.lit(table).alias("table"), "bucket").distinct())
        return {tuple(r) for part in [reduce(DataFrame.union, parts)] for r in part.collect()} if parts else set()

    def replace(self, tables: dict[str, DataFrame], lo: int, hi: int = -1, among: DataFrame | None = None, observations=None) -> None:
        """Store ``tables`` in place of all rows of a height range (or of the heights ``among`` it), in the order given.

        Run again after a failure, it leaves the tables as one clean run would.
        """
        self.delete_heights(lo, hi, report=False, among=among)
        self.add_tables(tables, observations)


def _new_load() -> str:
    """A name that sorts after those of earlier loads."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _ddl_columns(ddl: str) -> list[str]:
    return [part.strip() for part in ddl.split(",")]


def open_store(spark: SparkSession, database: str, location: str, bucket_size: int = DEFAULT_BUCKET_SIZE) -> TableStore:
    return TableStore(spark, database, location, bucket_size).create()
