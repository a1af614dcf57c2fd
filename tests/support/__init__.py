"""Table builders, comparisons and fault injection for the tests."""
