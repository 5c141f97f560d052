"""ledgerline: a Spark-native engine for landed market data.

It turns landed vendor responses into typed, keyed tables, loads them
incrementally with per-security cursors and late corrections, builds
survivorship-free security universes, joins prices, factors, status and
share capital into point-in-time wide tables, and audits coverage and
freshness. Everything is expressed with DataFrames and Spark SQL so that
Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
