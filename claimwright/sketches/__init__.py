"""Approximate queries using compact, mergeable sketches."""
