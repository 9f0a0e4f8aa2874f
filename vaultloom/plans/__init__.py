"""Workflows that modify multiple tables in a safe order: loads, maintenance and migrations."""
