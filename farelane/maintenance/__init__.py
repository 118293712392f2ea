"""Incremental maintenance of stored marts. All jobs in this package are idempotent."""
