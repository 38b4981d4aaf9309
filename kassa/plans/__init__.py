"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, reads what it needs and returns the resulting DataFrame."""
