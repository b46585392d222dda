WITH levels AS (
    SELECT 'customer_type' AS level, customer_id, instrument_type, total_buys, total_sells, current_value FROM performance_report
    UNION ALL
    SELECT 'type', NULL, instrument_type, SUM(total_buys), SUM(total_sells), SUM(current_value)
    FROM performance_report GROUP BY instrument_type
    UNION ALL
    SELECT 'total', NULL, NULL, SUM(total_buys), SUM(total_sells), SUM(current_value) FROM performance_report
)
SELECT level, customer_id, instrument_type,
       CAST(total_buys AS DECIMAL(38, 12)) AS total_buys, CAST(total_sells AS DECIMAL(38, 12)) AS total_sells,
       CAST(current_value AS DECIMAL(38, 12)) AS current_value,
       CAST(current_value + total_sells - total_buys AS DECIMAL(38, 12)) AS "return",
       CASE WHEN total_buys <> 0 AND current_value IS NOT NULL
            THEN 100 * (CAST(current_value + total_sells AS DOUBLE) / CAST(total_buys AS DOUBLE) - 1) END AS roi
FROM levels
