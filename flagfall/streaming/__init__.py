"""Structured Streaming jobs that process files as they land.

Trip records can arrive years late or be dated decades in the future, so no watermark is safe.
State that grows with trip volume is therefore kept in partitioned tables instead of Spark's state store,
and each micro-batch touches only the partitions for its own periods. Every micro-batch is idempotent,
which together with the stream's checkpoint gives each job exactly-once semantics.
"""
