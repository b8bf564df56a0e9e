"""Analyses, organized as one package per business domain.

In each package, the analysis modules define DataFrame transformations, ``jobs`` runs them on
exports and writes reports, ``queries`` runs them on the Parquet tables in a data directory, and
``sql`` provides independent DuckDB reference queries for the tests.
"""
