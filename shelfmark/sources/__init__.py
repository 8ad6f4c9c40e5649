"""Readers and writers for plain-text directories, Parquet tables, word count files and stored tables."""
