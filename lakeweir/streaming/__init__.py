"""Structured Streaming versions of the batch jobs.

Sources send duplicates and deliver data weeks late, so rows must not be dropped by a watermark, and
unbounded state should not be held on the executors. These streams store their state in tables
partitioned by day, and each micro-batch reads only the partitions it can affect. Every write includes
the batch ID, so replaying a batch after a restart is idempotent.
"""
