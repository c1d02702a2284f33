"""Batch jobs that write data. Each is safe to rerun at any time, including after a failure."""
