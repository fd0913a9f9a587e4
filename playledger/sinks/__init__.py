"""Append-only Parquet tables: insert-if-absent events and latest-wins logs."""
