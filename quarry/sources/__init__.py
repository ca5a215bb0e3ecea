"""Readers and writers: declared table schemas, files, HTML tables and nested JSON."""
