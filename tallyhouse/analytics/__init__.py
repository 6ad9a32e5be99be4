"""Analytical warehouse queries. Each takes a star schema or a table and returns a DataFrame."""
