"""Structured Streaming jobs that keep tables current while the staged log arrives.

Each job reads the staging folder as a file stream, keeps its running state
in Spark's checkpointed state store, and writes every micro-batch through
``foreachBatch`` into a versioned table: batch ``n`` produces version ``n``
from version ``n - 1``.  A batch that is replayed after a failure rewrites
the same version from the same input, so a restart neither loses nor repeats
rows.
"""
