"""Sentence analysis, lookup analytics and word recommendations for learners of Japanese."""

__version__ = "0.1.0"
