"""Readers: stored Parquet tables and landed JSON archives."""
