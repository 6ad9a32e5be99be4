"""Warehouse storage and the load jobs for each layer."""
