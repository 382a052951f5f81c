"""Trip and station analytics.

These accept both the raw tables, with string timestamps, and the typed tables written by the
ingest jobs.
"""
