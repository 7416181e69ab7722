"""Readers and writers: vendor pages, Parquet tables, CSV and JSON files, and databases."""
