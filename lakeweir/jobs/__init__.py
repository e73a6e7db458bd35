"""Batch jobs that process data from the landing zone through to the Gold layer."""
