"""Batch jobs that write tables and keep them up to date.

If ``target`` is omitted, a job writes to a new directory under the session's checkpoint directory.
"""
