"""Readers: configuration and history tables, landed files, CSV feeds."""
