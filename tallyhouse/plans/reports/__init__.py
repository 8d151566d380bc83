"""Indicators, balances and other reports over the star schema."""
