"""Structured Streaming jobs.

Lookups can arrive days late and more than once, and none may be dropped, so watermarks cannot be used. Per-identity
state is kept in Spark's state store. History is stored in tables partitioned by day, and each batch reads only the
partitions that its rows can affect.

Every write is idempotent and keyed by batch ID. A job restarted on the same ``folder`` resumes from its checkpoint,
and its result is independent of arrival order and batch boundaries.
"""
