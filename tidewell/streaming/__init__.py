"""Streaming sinks and bounded runs."""

__all__ = [
]
