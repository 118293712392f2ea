"""Ingest deliveries and the zone lookup into raw tables. No data cleaning happens at this stage."""
