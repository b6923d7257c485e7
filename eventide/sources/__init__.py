"""Readers: Parquet tables, topic records, typed CSV and text files."""
