"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``, to which the caller adds a
checkpoint location and a trigger. Micro-batch processing is idempotent, so a job can safely be
stopped at any point.
"""
