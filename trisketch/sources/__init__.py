"""Readers for edge lists and item streams: Parquet tables, text files and lines."""
