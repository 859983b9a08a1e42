"""Structured Streaming jobs over a landing folder of customer rows."""
