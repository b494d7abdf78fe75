"""Sales analytics on Spark.

The package turns a flat order-line extract into three star schemas, upserts
them into a keyed warehouse with foreign-key checks, and reports sales by
customer, country, product line and month, with k-means value segments and
least-squares monthly trends. Every step is a lazy DataFrame plan, so Catalyst
prunes columns, pushes filters into the Parquet scan and picks join strategies.
"""

__version__ = "0.1.0"
