"""billflow: metadata-driven batch loads and billing-review analytics on Spark.

Subpackages:

* ``sources``   - declared schemas and readers for the billing source tables,
                  staging snapshots and JDBC range reads.
* ``functions`` - column expressions (calendar attribution, exact decimal
                  ratios, elapsed seconds, text excerpts).
* ``operators`` - reusable DataFrame operators: as-of lookup, schema
                  conforming, merges on control tables, quality reports.
* ``plans``     - the billing queries and the reports over the control table
                  and the run log.
* ``loads``     - the warehouse (atomic table replacement), the run log and the
                  load runner that refreshes targets from the control table.
* ``streaming`` - incremental run summaries and failure alerts over arriving
                  run-log rows.
* ``jobs``      - one entry point per job taking ``(spark, root)``.
"""

__version__ = "0.1.0"
