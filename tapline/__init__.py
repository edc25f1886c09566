"""tapline: contract checks and weekly offer features on Spark.

The library validates landed CSV and NDJSON files of offer impressions
("prints"), taps and payments ("pays") against declared contracts, loads the
files that pass into typed tables, and turns the typed tables into a weekly
feature table: every impression of the newest week with the user's earlier
views, taps, payments and spend on the same offer.

Everything is expressed as Spark DataFrame plans so Catalyst can prune
columns, push filters into the scans and plan the shuffles.
"""

__all__ = ["contracts", "functions", "operators", "plans", "sources", "streaming"]
