"""Reading and writing the activity tables."""

__all__ = [
]
