"""Readers for landed tables, writers for produced tables, and the landing jobs."""
