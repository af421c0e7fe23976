"""Incremental loading and continuously updated aggregates over landing statement lines."""
