"""Fraud investigation analytics built on the fraud rules and investigator verdicts."""
