"""Jobs and reports.

* ``starforge.plans.warehouse`` CRM/ERP feeds -> bronze -> silver -> gold star schema, its
  reports and quality checks.
* ``starforge.plans.orders``    the incremental order feed: bronze/silver appends, the type-2
  product dimension, the sales fact and their reports.
* ``starforge.plans.emissions`` county greenhouse-gas emissions reports.

Every ``run_<name>(spark, source_dir)`` function reads the raw tables under
``source_dir`` and returns the named result as a DataFrame.
"""
