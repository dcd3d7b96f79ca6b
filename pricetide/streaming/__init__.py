"""Structured Streaming jobs that keep a warehouse up to date.

Rows can arrive weeks late and must still be processed, so no job uses a watermark. State is stored
in date-partitioned warehouse tables, and each batch accesses only the days it affects. Batches are
idempotent, which turns Spark's at-least-once delivery into exactly-once results.
"""
