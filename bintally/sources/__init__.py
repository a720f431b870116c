"""Readers and writers for input feeds and output files."""
