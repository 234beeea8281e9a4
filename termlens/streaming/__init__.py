"""Structured Streaming versions of the incremental jobs.

Each job reads an input table as a stream of appended files, keeps its
progress in a checkpoint below the shared folder, and writes with an
exactly-once sink, so a stopped job restarted from its checkpoint neither
loses nor repeats rows.
"""
