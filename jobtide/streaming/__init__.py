"""Streaming jobs for the posting feed, the feedback feed and the CSV landing directory.

No job drops late records. Each produces the same tables regardless of input order, micro-batch boundaries,
duplicate delivery or restarts.
"""
