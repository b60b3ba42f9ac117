"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads files as they land, keeps its progress in a checkpoint
folder and writes through sinks that are idempotent per micro-batch, so
stopping and restarting (or replaying a batch) never loses or double
counts a record.
"""
