"""Warehouse jobs for a garden shop's sales and rental feeds, written for Spark.

The package turns raw operational feeds (customers, suppliers, categories,
products, orders, order lines, rentals, rental lines and a product change feed)
into cleansed operational tables and a star schema with type 2 product history.
Every job is a DataFrame transformation; input and output paths are arguments.
"""

__all__ = ["session", "tables"]
