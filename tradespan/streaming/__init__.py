"""Structured Streaming jobs that incrementally update stored tables.

A row may arrive months late and still change historical results, so there is no watermark and state would never expire.
Results are therefore kept in partitioned tables in shared storage, and each micro-batch rewrites only the affected
partitions. Spark's state store holds only the receipt IDs seen so far.
Each table records its last committed batch, giving every job exactly-once semantics across restarts and executor loss.

Each job has a function that starts it on a live stream, and a ``stream_*`` function that replays a stored input table
through it and returns the final result.
"""
