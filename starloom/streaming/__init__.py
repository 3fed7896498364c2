"""Structured Streaming versions of the ingest jobs.

Each runner reads a landing folder of Parquet files as a stream, keeps its
progress in a checkpoint folder and writes to a sink folder, so a restart
after a stop resumes where it left off without losing or repeating rows.
"""
