"""Queries that train, serve and evaluate word recommendations."""
