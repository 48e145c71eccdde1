"""Continuous jobs over arriving events."""
