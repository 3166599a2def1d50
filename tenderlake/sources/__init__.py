"""Readers for input CSV files and the raw Parquet lake."""
