"""Readers and writers: Parquet tables, landed files, delimited text, media and splits."""
