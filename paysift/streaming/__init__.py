"""Structured Streaming jobs that enrich, score and decide arriving payments."""
