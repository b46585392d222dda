WITH s AS (
    SELECT customer_id, count(*) AS n_types,
           CAST(SUM(total_buys) AS DECIMAL(38, 12)) AS total_buys,
           CAST(SUM(total_sells) AS DECIMAL(38, 12)) AS total_sells,
           CAST(SUM(current_value) AS DECIMAL(38, 12)) AS current_value
    FROM performance_report GROUP BY customer_id
)
SELECT *, CAST(current_value + total_sells - total_buys AS DECIMAL(38, 12)) AS "return",
       CASE WHEN total_buys <> 0 AND current_value IS NOT NULL
            THEN 100 * (CAST(current_value + total_sells AS DOUBLE) / CAST(total_buys AS DOUBLE) - 1) END AS roi
FROM s
