"""Structured Streaming jobs. Each resumes from its checkpoint and applies every micro-batch exactly once."""
