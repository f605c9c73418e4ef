"""ledgerline: a Spark-native sales warehouse.

Raw CRM and ERP extracts flow through three layers:

* bronze - typed, uncleaned copies of the six extracts (``sources``),
* silver - deduplicated, trimmed, decoded and repaired tables (``plans.silver``),
* gold   - a star schema of customers, products and sales (``plans.gold``),

and on to sales reports, data-quality checks, analytics and streaming jobs.
Every transform is a function from DataFrames to a lazy DataFrame built from
Spark's own expressions, so Catalyst and Tungsten plan the physical work.
"""

__version__ = "0.1.0"
