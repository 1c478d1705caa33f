"""Reusable DataFrame operators: text, ordering, profiling, relational helpers and statistics."""
