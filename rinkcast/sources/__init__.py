"""Declared-schema readers of the raw tables and the stores the jobs write."""
