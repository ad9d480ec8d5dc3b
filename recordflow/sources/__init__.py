"""Declared table schemas, readers and writers: Parquet tables, delimited text,
JSON lines, bzip2 archives and publishing."""
