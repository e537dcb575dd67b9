"""Readers and writers for Parquet folders, source files, databases and published tables."""
