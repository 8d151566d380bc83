"""Tallyhouse: load a bank's ledger exports into a star schema and report on it, with PySpark."""

__version__ = "0.1.0"
