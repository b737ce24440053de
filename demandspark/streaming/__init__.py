"""Incremental jobs with Structured Streaming.

Each stream reads new rows of a source table as micro-batches and, in
``foreachBatch``, applies the same batch operators as the batch jobs, then
upserts the result into a date-partitioned table
(:func:`demandspark.operators.upsert.merge_latest`).  Progress lives in the
stream checkpoint and the state in the upserted tables, so a stopped stream
resumes where it left off; a re-delivered micro-batch changes nothing because
the upsert is idempotent.
"""
