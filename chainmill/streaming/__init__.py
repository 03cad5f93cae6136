"""Structured Streaming jobs that incrementally update tables as extract files arrive.

Aggregation keys (holders, senders and days) never expire and late data is always accepted, so the
jobs use no watermarks and keep aggregates outside Spark's state store. Each micro-batch is one
transaction, which makes replays idempotent, and partial aggregates are merged on read. For a table
backfilled by batch jobs, streaming starts at the block where the backfill ended.
"""
