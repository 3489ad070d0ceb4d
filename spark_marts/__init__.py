"""Spark-native marketing and product-usage marts.

The package turns raw ad-network report feeds into one daily performance mart,
builds a per-user activity dimension from client event logs, refreshes both
incrementally or from streams, and validates them with data-quality checks that
return the offending rows.  Everything is expressed with DataFrame built-ins so
Catalyst plans it and the same code runs locally or on a cluster.
"""

__version__ = "0.1.0"
