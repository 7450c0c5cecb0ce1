"""Reusable DataFrame transformations used to build the marts and reports."""
