"""Profiling and validation of incoming CSV files as raw text, before a schema is applied.

The jobs take two tables. The files table has one row per file: file_id, feed, file_path, loaded_at and header_text.
The records table has one row per data record: record_id, file_id and record_text. `landing.read_landed_files` builds
both from a directory. Records are never grouped by file before aggregation, so a very large file is spread over all tasks.
"""
