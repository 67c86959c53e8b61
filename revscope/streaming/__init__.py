"""Streaming versions of the reports, fed by dump files landing in a folder."""

__all__ = [
]
