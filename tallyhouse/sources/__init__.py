"""Readers and writers: CSV exports, stored Parquet tables and relational databases."""
