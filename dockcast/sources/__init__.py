"""Data sources: stored tables, landed API responses and message topics."""
