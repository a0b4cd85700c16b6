"""slotwise: change-data-capture log analytics on Spark.

Captured PostgreSQL logical-replication frames (text-mode ``pgoutput``) and
JSON Lines change events go in as DataFrames; decoded messages, whole
committed transactions, deduplicated change logs, current-state tables and
audits of the log come out.  Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions, windows, joins and aggregates, so
Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
