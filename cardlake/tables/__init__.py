"""Persistent tables with atomic append, replace and upsert operations."""
