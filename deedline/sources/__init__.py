"""Readers of the raw inputs: delivered sale records, feed pages, monitor polls."""

from deedline.sources.feed import day_slice, read_table, scan_feed_rows

__all__ = [
    "day_slice",
    "read_table",
    "scan_feed_rows",
]
