"""Structured Streaming versions of the incremental jobs.

Every job reads its input as a file stream, runs with a checkpoint folder so
that a restarted query resumes from saved progress, and writes with
exactly-once semantics: append-only results go to Spark's file sink, and
per-batch results are written by ``foreachBatch`` to a folder named after the
batch id, overwritten if the batch is replayed. A finished result is read
back from the sink, so it reflects exactly the rows that were committed.
"""
