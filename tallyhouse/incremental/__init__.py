"""Incremental tables that load one batch at a time and write only the affected data.

Every step is idempotent and safe to rerun after an interruption.
"""
