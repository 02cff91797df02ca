"""Structured Streaming versions of the counting jobs for files that keep landing."""
