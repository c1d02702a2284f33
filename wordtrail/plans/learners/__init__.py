"""Queries on learner behavior and vocabulary recall."""
