"""Parquet table sinks: enforced appends, partition replacement, staged rewrites.

Tables are Parquet folders, partitioned by a date column where the data has
one.  Parquet has no multi-file transactions, so every sink is written to be
safe to re-run: appends are keyed (insert-only) or partition-scoped
overwrites, and whole-table rewrites go through a staging copy first.
Readers may see a partially written table while a sink runs.
"""
