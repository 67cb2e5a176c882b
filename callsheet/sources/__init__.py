"""Readers and writers for tables, logs and files."""
