"""Models trained on historical claims."""
