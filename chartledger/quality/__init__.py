"""Declarative data quality tests: load a spec and run it against tables."""
