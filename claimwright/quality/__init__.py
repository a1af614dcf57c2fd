"""Data quality audits of delivered files and claim records, and their quarantine tables."""
