"""Analytical reports: flows, trends, traffic, route graph analysis and approximate aggregates."""
