"""Readers and writers: Parquet tables, CSV folders, JDBC ranges, stored tables."""
