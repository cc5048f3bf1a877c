"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Corrections can arrive years late, so the jobs use no watermarks. Each micro-batch is merged into
stored tables that hold the history, and running ratings are kept in Spark's state store. Batch
writes are idempotent, so resuming from a checkpoint neither loses nor duplicates data.
"""
