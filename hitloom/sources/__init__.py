"""Readers, writers and schemas for log files and Parquet tables."""
