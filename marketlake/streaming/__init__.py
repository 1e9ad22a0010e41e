"""Structured Streaming jobs over order and payment exports arriving as files."""

__all__ = [
]
