"""Structured Streaming jobs that keep post tables up to date as lines arrive."""
