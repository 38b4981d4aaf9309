"""Outputs: keyed Parquet tables, relational delivery and console preview."""
