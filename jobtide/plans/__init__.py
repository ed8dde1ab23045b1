"""Batch jobs.

Each module defines DataFrame transformations, followed by the ``run_*`` entry points that apply them to the
tables in a data directory.
"""
