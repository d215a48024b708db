"""Structured Streaming jobs that keep the stored tables current as inputs land.

All state lives in the versioned warehouse, not in Spark's state store: a
property can resell years later, so no watermark could ever expire it. Each
micro-batch runs the same load as a daily job under a warehouse version fixed
by its batch id, so a retried batch rewrites its own uncommitted output or is
skipped when it already committed, and a restart resumes from the checkpoint.
"""

__all__ = []
