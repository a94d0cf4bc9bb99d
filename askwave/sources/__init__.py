"""Readers and writers for input tables, file formats and stored results."""
