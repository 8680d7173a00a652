"""Structured Streaming versions of the marts, upserts and de-duplication.

Each job reads landing tables as file streams in landing order.  Spark keeps
the state of its joins and groupings in its state store, so a restart from the
stream checkpoint neither loses nor double-counts a row.
"""
