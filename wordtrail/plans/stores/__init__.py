"""Queries that load, read, audit and compact the keyed stores."""
