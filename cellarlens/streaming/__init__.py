"""Structured Streaming jobs: line ingest, keyed totals and invoice upserts.

All three keep their progress in a checkpoint folder, so a stopped stream
resumes where it left off: Spark replays an unfinished micro-batch with the
same id and the same rows, and every sink here is idempotent per batch id.
"""
