"""The incremental order feed: layered appends, a type-2 product dimension and reports."""
