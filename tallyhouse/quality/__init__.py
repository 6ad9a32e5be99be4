"""Read-only data quality checks and reconciliations. Callers decide how to handle findings."""
