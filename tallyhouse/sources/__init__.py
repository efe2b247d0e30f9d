"""Readers and sinks: CSV, JSON Lines, Parquet tables and relational databases."""
