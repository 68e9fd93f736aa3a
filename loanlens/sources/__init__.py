"""Readers for Parquet tables, CSV exports and JSON requests, and writers for results."""
