"""arcflow: graph ranking and run analytics on Spark DataFrames.

The library reads graphs stored as compressed sparse row (CSR) tables, turns them
into vertex and arc tables, computes degree statistics, runs message-passing vertex
programs and several PageRank variants, and summarises the memory samples, console
logs and phase marks of many ranking runs.  Every operator takes and returns Spark
DataFrames; job-level functions in :mod:`arcflow.plans` take a SparkSession and the
folder holding the input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
