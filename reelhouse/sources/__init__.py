"""Sources and sinks: Parquet feed tables, inbox files, the table store, JDBC."""

from reelhouse.sources.tables import FeedTables

__all__ = ["FeedTables"]
