"""Structured Streaming jobs.

Each job reads a source folder as a file stream and hands every micro-batch
to an incremental store through ``foreachBatch``.  The store's batch marks,
keyed by the stream's batch id, make replayed micro-batches no-ops, and the
stream checkpoint records which files were read, so a restart from the
checkpoint neither loses nor repeats input.  No state is kept in executor
memory: it lives in the stored tables on shared storage.
"""

__all__ = [
]
