"""Network analysis of customers, policies and hospitals."""
