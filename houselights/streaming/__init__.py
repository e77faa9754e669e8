"""Structured Streaming jobs that keep tables up to date as files arrive.

Late data must never be dropped, so watermarks cannot be used to evict state from Spark's state store. State that grows
with traffic is instead kept in a :class:`~houselights.streaming.journal.Journal` on shared storage, partitioned by
time. Each micro-batch reads only the hours that its rows can affect, and appends only its changes to large tables.
"""
