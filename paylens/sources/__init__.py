"""Schemas, readers and writers for the transaction tables and files."""
