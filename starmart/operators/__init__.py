"""Reusable DataFrame operators: joins, top-1 per key, aggregations, sketches, checks."""
