"""Readers and writers: declared-schema table reads, ingestion, exports and report files."""
