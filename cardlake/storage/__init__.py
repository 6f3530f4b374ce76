"""Shared storage utilities: file system operations, scratch space and single-file exports."""
