"""Structured Streaming jobs.

Each ``start_*`` function takes its sources, its sinks and a :class:`Run`, and returns the running
query. Jobs resume from their checkpoints without data loss or duplicates. None uses a watermark:
client clocks are unreliable and events can arrive days late, but every click must be counted.
"""

from wordtrail.streaming.runner import Run

__all__ = ["Run"]
