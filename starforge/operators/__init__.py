"""Reusable DataFrame operators.

* ``dedup``    newest row per key (partial top-1 before the shuffle)
* ``versions`` end dates rebuilt from the next version's start
* ``keys``     dense surrogate keys without a single-partition window
* ``joins``    fact-to-dimension joins with a checked broadcast and NULL-key bypass
* ``windows``  trailing calendar windows as shifted equi-joins
* ``scd2``     type-2 staging and apply as one full outer join
* ``quality``  key, duplicate, whitespace, domain and reconciliation checks
* ``ordering`` deterministic total orders for ranking and numbering
"""
