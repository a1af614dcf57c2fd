"""Dashboards, restatements and actuarial views of the claim KPIs."""
