"""Batch jobs that read files or keep stored tables and models up to date."""
