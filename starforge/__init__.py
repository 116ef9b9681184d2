"""starforge: dimensional warehouses on plain Apache Spark.

The library turns raw CRM/ERP extracts, an incremental order feed and a
county emissions table into cleansed tables, star schemas, a type-2
slowly changing product dimension and reporting queries.  Everything is
expressed with DataFrames so that Catalyst and adaptive query execution
choose the physical plan.

Layout:

* ``starforge.sources``   typed feed readers, table stores and load logs
* ``starforge.functions`` column expressions used by the cleansing rules
* ``starforge.operators`` reusable DataFrame operators (dedup, keys, SCD2, ...)
* ``starforge.plans``     the warehouse, incremental and report jobs
* ``starforge.streaming`` Structured Streaming versions of the order-feed jobs
"""

__version__ = "0.1.0"
