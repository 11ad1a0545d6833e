"""Structured Streaming versions of the session, channel report, path and
attribution jobs.

Event shard files are read as a file stream with the declared nested
schema. Each micro-batch is handled in ``foreachBatch``: its rows are merged
into day-partitioned tables by key (``sources.upsert``), and only the
partitions the batch touches are rewritten. The running state lives in those
tables rather than in the state store, so late rows can reopen sessions of
any age without keeping every session in executor memory. The streaming
checkpoint records which files each batch read; together with the
per-partition versions this makes a restart after a stop exact.
"""
