"""Policy coverage analysis: version history, limits, gaps and uncovered claims."""
