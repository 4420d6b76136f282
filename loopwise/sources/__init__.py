"""Readers and writers: Parquet tables, header CSV and partitioned example shards."""
