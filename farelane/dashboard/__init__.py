"""Dashboard data layer: filters, panel queries and support for serving many requests."""
