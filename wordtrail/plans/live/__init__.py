"""Queries that incrementally update a table from a stream and return its final state."""
