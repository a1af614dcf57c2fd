"""Structured Streaming jobs over the claim feed."""
