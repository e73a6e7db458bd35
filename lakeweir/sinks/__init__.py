"""Idempotent sinks for catalog tables and file moves, safe to retry after an interruption."""
