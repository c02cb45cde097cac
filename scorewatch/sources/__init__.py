"""Readers and writers: parquet tables, observation CSV files, the watched folder."""
