"""Readers for notifications, file listings, JSON Lines and the Parquet input tables."""
