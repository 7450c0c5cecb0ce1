"""Data quality checks for the sources, lookups and marts. They report problems but never correct them."""
