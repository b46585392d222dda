WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, currency ORDER BY requested_at, payload_id) AS rn FROM fx_candidates
)
SELECT l.date, l.currency, s.payload_id AS stored_payload_id, l.payload_id AS ignored_payload_id,
       s.rate AS stored_price, l.rate AS ignored_price,
       CASE WHEN s.rate <> 0 THEN CAST(l.rate AS DOUBLE) / CAST(s.rate AS DOUBLE) - 1 END AS relative_change
FROM ranked l JOIN ranked s ON s.rn = 1 AND l.rn > 1 AND s.date = l.date AND s.currency = l.currency
WHERE l.rate <> s.rate
