"""Structured Streaming jobs over message and text-line streams."""
