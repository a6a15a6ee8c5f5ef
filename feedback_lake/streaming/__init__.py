"""Structured Streaming jobs with exactly-once results, even for late or duplicate rows."""
