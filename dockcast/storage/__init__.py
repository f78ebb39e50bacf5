"""Shared file system utilities: atomic publishing and scratch space for jobs."""
