"""Structured Streaming jobs whose results do not depend on arrival order or batch boundaries.

Flows and their duplicates may arrive days late and must still be counted exactly once. A watermark would drop
them, state without a watermark would grow unbounded, and Spark's stateful operators send all rows of a hot key
to one task. These jobs therefore store their state in Parquet tables partitioned by day. Each micro-batch reads
and rewrites only the affected partitions, using the same skew-safe operators as the batch jobs.
"""
