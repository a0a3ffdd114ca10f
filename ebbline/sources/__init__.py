"""Readers for input tables and CSV export directories."""
