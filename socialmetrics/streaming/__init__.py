"""Structured Streaming jobs that keep the tables current."""

__all__ = [
]
