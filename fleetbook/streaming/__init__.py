"""Structured Streaming jobs: fill-up ingest, loan balances, monthly car costs
and snapshot validation.

Each job reads its tables as file streams, keeps its progress and state in a
checkpoint folder, and writes each micro-batch with ``foreachBatch`` into a
folder named by the batch id, overwriting it. A batch replayed after a
restart therefore rewrites the same folder: nothing is lost or repeated.
Aggregating jobs write, per batch, the rows whose totals changed; the
current table is the latest row per key across batches.
"""
