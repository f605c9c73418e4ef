"""Table-level operators that Spark lacks as a single call.

Each is a composition of DataFrame operations: aggregation with map-side
combine, windows partitioned on a key, and small broadcast tables whose size
is bounded by a parameter rather than by the data.
"""
