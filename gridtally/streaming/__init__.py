"""Structured Streaming building blocks: feeds, end of input, windows and runs."""
