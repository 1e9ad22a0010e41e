"""marketlake: marketplace analytics on Spark.

Raw marketplace exports (orders, item lines, payments, reviews, customers,
sellers, products, category names and GPS points) are loaded into bronze,
silver and gold Parquet layers, audited, repaired, enriched, joined into
marts and summarised as business KPIs. Every step is a function from
DataFrames to DataFrames built from Spark built-ins, so Catalyst plans the
whole chain and the same code runs on a laptop or a cluster.
"""

__all__ = ["schemas"]
