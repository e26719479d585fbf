"""Readers and writers for Parquet folders, CSV feeds, relational databases and the warehouse."""
