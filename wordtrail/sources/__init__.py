"""Readers and writers for the event feed, keyed logs, keyed tables and snapshots.

Every write is committed atomically to a new subdirectory. Nothing is overwritten, so readers
see a consistent view even if a job stops partway through.
"""
