"""Structured Streaming jobs: incremental staging, de-duplication, running
totals and scoring of records as they arrive.

Every job keeps its progress in a checkpoint folder and writes through a
sink that is exactly-once across restarts (the file sink's commit log, or a
result table that each trigger replaces whole). Running a job with
``available_now=True`` processes what has arrived and stops, which is how a
scheduled daily run drives it.
"""
