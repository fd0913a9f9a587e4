"""Structured Streaming versions of the loads.

Each stream reads a landing folder with the file source, hands every
micro-batch to the same idempotent load the batch jobs use (``foreachBatch``),
and keeps its progress in a checkpoint folder, so a stopped stream resumes
where it left off and a replayed micro-batch inserts nothing twice.  The
default trigger processes everything available, then stops.
"""
