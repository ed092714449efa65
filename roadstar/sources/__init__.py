"""Readers of landed data: record tables, the file listing, and the CSV files themselves."""
