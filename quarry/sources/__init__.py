"""Readers and writers: Parquet tables, delimited text records, manifests and submissions."""
