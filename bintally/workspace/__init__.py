"""Shared storage for job outputs, tables and intermediate results."""
