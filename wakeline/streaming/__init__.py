"""Structured Streaming jobs that incrementally update a store's tables.

No job uses a watermark, because reports can arrive days late and none may be dropped. Small state
(one row per vessel or alert) is kept in Spark's state store. State that grows with every report
is kept in tables partitioned by day, and each micro-batch reads only the affected partitions.
"""
