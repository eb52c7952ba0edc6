"""Backfills that replay stored tables through the streaming jobs."""
