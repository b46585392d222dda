WITH existing AS (
    SELECT DISTINCT date, currency FROM fx_candidates WHERE requested_at < TIMESTAMP '2020-07-01 00:00:00'
),
batch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, currency ORDER BY requested_at, payload_id) AS rn
                   FROM fx_candidates WHERE requested_at >= TIMESTAMP '2020-07-01 00:00:00')
    WHERE rn = 1
)
SELECT date, 'EUR' AS base_currency, currency, rate AS price
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.date = b.date AND e.currency = b.currency)
