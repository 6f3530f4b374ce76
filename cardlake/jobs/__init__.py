"""Batch jobs that load, export and maintain stored data."""
