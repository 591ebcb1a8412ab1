"""Structured Streaming jobs: sales facts, daily revenue and product history."""
