"""Queries for the lookup dashboard."""
