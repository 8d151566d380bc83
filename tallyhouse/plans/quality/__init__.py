"""Data quality profiling, integrity checks and audits."""
