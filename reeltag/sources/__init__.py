"""Readers and writers: Parquet tables, text files, stored models and versioned tables."""
