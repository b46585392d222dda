WITH p AS (SELECT customer_id, current_value FROM valued_pairs WHERE current_value > 0),
t AS (SELECT customer_id, count(*) AS n_positions, CAST(SUM(current_value) AS DECIMAL(38, 12)) AS total_value FROM p GROUP BY 1)
SELECT t.customer_id, t.n_positions, t.total_value,
       max(CAST(p.current_value AS DOUBLE) / CAST(t.total_value AS DOUBLE)) AS max_share,
       SUM(power(CAST(p.current_value AS DOUBLE) / CAST(t.total_value AS DOUBLE), 2)) AS hhi
FROM t JOIN p USING (customer_id)
GROUP BY t.customer_id, t.n_positions, t.total_value
