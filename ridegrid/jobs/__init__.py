"""Batch jobs that write maps and keep stored tables up to date."""
