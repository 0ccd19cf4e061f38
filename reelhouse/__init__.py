"""Media catalogue and viewing analytics on Spark: feed loading, key checks, upserts and session analytics."""

__version__ = "0.1.0"
