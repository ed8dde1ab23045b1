"""Readers and writers: input tables, CSV deliveries, message feeds and result tables."""
