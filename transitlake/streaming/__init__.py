"""Structured Streaming versions of the cleaning and demand jobs.

Streams pick up new files incrementally with an explicit schema, keep their
progress and state in a checkpoint folder (restart resumes without loss or
repeated output), and write to their own Silver paths, apart from batch
output.  Dedup and windows are bounded by event-time watermarks.
"""
