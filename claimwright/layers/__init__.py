"""The bronze, silver, enriched, gold and KPI layers, one module per step."""
