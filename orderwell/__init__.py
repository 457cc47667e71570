"""Order analytics on Spark.

Raw order and line files are loaded once each, staged, turned into facts,
dimensions and a revenue mart, kept current with incremental upserts and a
type-2 customer history, checked for quality and freshness, and reported on
(credits, loads, slow queries and model runs).  Everything is a DataFrame
plan: reading, joining, grouping and writing all run as Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
