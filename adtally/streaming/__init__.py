"""Streaming jobs that update result tables incrementally.

Delivery data arrives up to two months late and invoices even later, so no job sets a watermark or drops
late rows. Results are independent of arrival order, micro-batch size and restarts.

Each job takes a streaming DataFrame, such as one from ``read_stream``, and a ``target`` folder, and returns
the running query. ``read_result`` returns the current result table. Lookup tables at a ``source`` location are
reloaded for every micro-batch, so a long-running job picks up new audience data and campaign billing terms.
"""

__all__ = []
