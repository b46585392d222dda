"""Trade and portfolio analytics on Spark.

Loads an instrument master, end-of-day prices, trades and exchange-rate
payloads with first-write-wins semantics, and answers portfolio reports
(positions, valuation, return, ROI, currency conversion) with DataFrame
operators.  Sub-packages:

* ``schemas``    -- table declarations: columns, keys, arrival order.
* ``sources``    -- readers and writers: landed tables, CSV, JSON, the table store, JDBC.
* ``functions``  -- column expressions shared by many jobs.
* ``operators``  -- generic DataFrame operators (validation, first-per-key, latest, scans).
* ``plans``      -- the domain logic: loads, positions, reports, analytics.
* ``streaming``  -- Structured Streaming versions of the loads and running aggregates.
* ``jobs``       -- ready-to-run jobs taking ``(spark, source_dir)``.
"""

__all__ = ["schemas", "session"]
