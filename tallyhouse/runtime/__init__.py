"""Shared runtime utilities: settings, file system access, scratch storage and concurrency."""
