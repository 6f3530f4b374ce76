"""Card-transaction analytics on Spark: ingest, bronze and gold tables, exports, reports, models."""

__version__ = "0.1.0"
