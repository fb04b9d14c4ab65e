"""Structured Streaming jobs. Each stores its output tables and checkpoint in one folder."""
