"""Data sources and sinks: topics, source CSV files and the consumer's part files."""
