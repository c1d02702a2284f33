"""Queries that tokenize and analyze sentences."""
