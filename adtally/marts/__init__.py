"""The traffic and revenue marts and their intermediate stages."""
