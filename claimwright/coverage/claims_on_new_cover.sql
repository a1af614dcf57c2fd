-- Claims within the first thirty days of one of their customer's spans of cover.
SELECT claim_id, c.customer_id, claim_date, claim_amount, span_start,
       (claim_date - span_start)::INT AS days_insured, lapse_days
FROM {{ current_claims }} c
JOIN {{ customer_coverage_spans }} s
  ON c.customer_id = s.customer_id AND claim_date BETWEEN span_start AND span_end
WHERE claim_amount > 0 AND claim_date - span_start < 30
