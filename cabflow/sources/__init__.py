"""Readers: Parquet tables, raw CSV lines, CSV files, JSON feeds and a paged API."""
