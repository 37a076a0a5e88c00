"""Structured Streaming jobs that incrementally update tables from the live feeds.

Rows can arrive days late and must not be dropped, so there is no watermark and Spark's state store
would grow unbounded. State is kept in partitioned Parquet tables instead, and each batch reads only
the affected partitions. Batches are idempotent, which together with checkpointing gives every job
exactly-once semantics across restarts.
"""
