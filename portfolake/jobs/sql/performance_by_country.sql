WITH s AS (
    SELECT i.country_name, count(DISTINCT v.customer_id) AS n_customers, count(*) AS n_positions,
           CAST(SUM(v.total_buys) AS DECIMAL(38, 12)) AS total_buys,
           CAST(SUM(v.total_sells) AS DECIMAL(38, 12)) AS total_sells,
           CAST(SUM(v.current_value) AS DECIMAL(38, 12)) AS current_value
    FROM valued_pairs v LEFT JOIN s_instruments i USING (instrument_id)
    GROUP BY 1
)
SELECT *, CAST(current_value + total_sells - total_buys AS DECIMAL(38, 12)) AS "return",
       CASE WHEN total_buys <> 0 AND current_value IS NOT NULL
            THEN 100 * (CAST(current_value + total_sells AS DOUBLE) / CAST(total_buys AS DOUBLE) - 1) END AS roi
FROM s
