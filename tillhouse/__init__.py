"""Retail warehousing on Spark: from point-of-sale exports to a star schema, reports and forecasts."""

__version__ = "0.1.0"
