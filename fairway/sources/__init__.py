"""Readers and writers: Parquet tables, delivered CSV lines and files, publishing."""
