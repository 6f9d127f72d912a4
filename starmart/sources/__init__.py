"""Readers, loaders and sinks: raw tables, CSV policies, table and view publishing."""
