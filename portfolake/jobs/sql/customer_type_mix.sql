WITH v AS (SELECT * FROM performance_report WHERE current_value IS NOT NULL),
t AS (SELECT customer_id, SUM(current_value) AS total FROM v GROUP BY customer_id)
SELECT v.customer_id, v.instrument_type, v.current_value, CAST(v.current_value AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM v JOIN t USING (customer_id) WHERE t.total <> 0
