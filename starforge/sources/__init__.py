"""Sources and sinks: typed feed readers and table stores."""

from starforge.sources.feeds import (FEED_SCHEMAS, ORDER_COLUMNS, WAREHOUSE_FEEDS,
                                     cast_positional, feed_schema, read_csv_inferred,
                                     read_csv_raw, read_feed, sanitize_column_names)
from starforge.sources.tables import TableStore

__all__ = ["FEED_SCHEMAS", "ORDER_COLUMNS", "WAREHOUSE_FEEDS", "TableStore", "cast_positional",
           "feed_schema", "read_csv_inferred", "read_csv_raw", "read_feed",
           "sanitize_column_names"]
