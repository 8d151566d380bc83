"""Structured Streaming jobs that keep tables up to date, handling out-of-order and arbitrarily late data."""
