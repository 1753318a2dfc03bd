"""Structured Streaming jobs over archive lines as they arrive.

Arriving archive files land as Parquet files of ``(line_id, file_name, raw)``
in a folder; each job reads that folder as a file stream, keeps its progress
(and any aggregation state) in a checkpoint folder, and writes its results so
that a stop and restart neither loses nor repeats a line.
"""
