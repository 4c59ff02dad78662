"""ledgerlake: Spark jobs that index an exported proof-of-stake ledger.

From exported blocks, receipts, contract events, name records and contract
results, the jobs derive five tables (block, tx, name, token and
token_transfer) and keep them consistent under skipped heights, chain
reorganisations, holes and rebuilds, in batch and under Structured Streaming.
"""

__version__ = "0.1.0"
