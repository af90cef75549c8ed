"""Readers and writers for CSV exports, topics, Parquet tables and relational databases."""
