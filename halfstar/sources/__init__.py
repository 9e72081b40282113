"""Readers for raw files and tables, and crash-safe writers for results."""
