"""Readers for the marketplace's source tables, and crash-safe writers for output tables and files."""
