"""Taxi trip analytics on Spark: from monthly meter deliveries to tested marts and reports."""

__version__ = "0.1.0"
