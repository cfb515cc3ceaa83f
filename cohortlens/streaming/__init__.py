"""Structured Streaming versions of the indicator load."""
