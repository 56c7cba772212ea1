"""Incremental collection with Structured Streaming.

Landed files are read as a stream; each micro-batch is processed with
``foreachBatch`` and its output is written to partitions named by the batch id,
with overwrite, so a batch replayed after a failure replaces its own output and
never duplicates it.  Progress lives in the streaming checkpoint, so a stopped
job restarts where it left off.  The upsert rule (the latest fetch of a page
wins) is applied when the table is read: a fetch log records every fetch, and
the current table keeps only rows of each key's latest fetch (merge on read).
"""
