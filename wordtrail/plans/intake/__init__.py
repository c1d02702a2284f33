"""Queries on the raw event feed and on raw clicks."""
