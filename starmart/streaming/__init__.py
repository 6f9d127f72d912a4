"""Continuous and incremental variants of the jobs."""
