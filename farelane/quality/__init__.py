"""Data quality checks: declarative tests, monitors, and audits of the cleaning step."""
