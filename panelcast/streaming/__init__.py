"""Structured Streaming jobs that keep truth, scores and features current."""
