"""Structured Streaming jobs over a CSV landing folder.

Files are picked up in modification-time order, one or more per
micro-batch, and tracked in a checkpoint so each is read once across runs.
"""

__all__ = [
           ]
