"""Readers and writers for CSV exports and reports, Feather files and keyed Parquet tables."""
