"""Derivation of the five tables from a set of blocks and the side tables.

One :class:`Derivation` holds the shared intermediates: the decoded txs feed
the tx, name, token and transfer tables, and the decoded transfer events feed
the transfer table and the per-tx transfer counts.  Batch loads persist those
intermediates so the export is scanned and decoded once for all outputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import blocks as blk
from ledgerlake.operators import names, tokens, transactions, transfers
from ledgerlake.plans.store import setting
from ledgerlake.sources.exports import Sources

DEFAULT_RANGE_WIDTH = names.DEFAULT_RANGE_WIDTH


class Derivation:
    """Lazily built tables over ``blocks``, whose copies are removed once their rows are narrow."""

    def __init__(self, blocks: DataFrame, sources: Sources, range_width: int = DEFAULT_RANGE_WIDTH, cache: bool = True):
        self.blocks = blocks
        self.sources = sources
        self.range_width = range_width
        self.cache = cache
        self._persisted: list[DataFrame] = []

    @cached_property
    def name_states(self) -> DataFrame:
        return self.sources.name_states()

    @cached_property
    def receipts(self) -> DataFrame:
        return self.sources.receipts(F.col("status") == "CREATED")

    @cached_property
    def events(self) -> DataFrame:
        return self.sources.events(F.col("event_name") == "transfer")

    @cached_property
    def txs(self) -> DataFrame:
        return transactions.flatten_txs(self.blocks)

    @cached_property
    def decoded(self) -> DataFrame:
        """Decoded txs; several outputs branch off them, so they are cached on first use.

        The cache is filled by the first job that reads it and shared by every
        branch of that job: the call payloads are decoded once.
        """
        return self._keep(transactions.distinct_txs(transactions.decoded_txs(self.txs)))

    @cached_property
    def matched_transfers(self) -> DataFrame:
        matched = transfers.matched_transfer_events(self.decoded, self.receipts, self.events)
        return self._keep(transfers.decoded_transfers(matched))

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cache rows in partitions that fit their size.

        By default Spark keeps every shuffle partition of a cached result, however small, and each of the many reads
        of it takes a task for each.
        """
        if self.cache:
            with setting(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"):
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return df

    @cached_property
    def transfers_with_hash(self) -> DataFrame:
        return transfers.transfer_rows(self.matched_transfers, self.name_states, self.range_width)

    @cached_property
    def token_transfer(self) -> DataFrame:
        return self.transfers_with_hash.drop("tx_hash")

    @cached_property
    def tx(self) -> DataFrame:
        counts = transfers.transfer_counts(self.matched_transfers)
        return transactions.tx_rows(self.decoded, counts, self.name_states, self.range_width)

    @cached_property
    def name(self) -> DataFrame:
        return names.name_rows(self.decoded, self.name_states, self.range_width)

    @cached_property
    def token(self) -> DataFrame:
        return tokens.token_rows(self.decoded, self.receipts, self.sources.contract_results())

    @cached_property
    def block(self) -> DataFrame:
        return blk.block_rows(self.blocks, self.name_states, self.range_width)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def release(self) -> None:
        """Drop the cached intermediates (MEMORY_AND_DISK: a partition lost with
        an executor is recomputed from the export scan, so caching never makes
        a job depend on one executor)."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def derivation(spark, data_dir: str, lo: int = 0, hi: int = -1, range_width: int = DEFAULT_RANGE_WIDTH) -> Derivation:
    """Derivation over the exported blocks with ``lo <= height <= hi``."""
    sources = Sources(spark, data_dir, lo, hi)
    return Derivation(sources.blocks(), sources, range_width)
