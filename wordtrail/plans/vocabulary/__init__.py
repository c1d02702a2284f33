"""Queries about words, grammar, sentences and sites."""
