-- Gold brought up to date step by step equals gold computed at once.
SELECT * EXCLUDE (ingestion_time) FROM {{ claims_gold_scoring }}
