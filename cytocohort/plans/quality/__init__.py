"""Data quality checks for deliveries and the store, and load reconciliation."""
