"""Structured Streaming jobs over arriving order records.

Every job keeps a checkpoint, so a restart resumes from the last committed
batch: file sinks are exactly-once through their commit log, and the
``foreachBatch`` sinks here are idempotent (complete results overwrite, keyed
upserts replace only by newer versions), so a replayed batch changes nothing.
"""
