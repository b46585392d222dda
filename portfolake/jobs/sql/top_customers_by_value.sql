WITH s AS (
    SELECT customer_id, CAST(SUM(total_buys) AS DECIMAL(38, 12)) AS tb, CAST(SUM(total_sells) AS DECIMAL(38, 12)) AS ts,
           CAST(SUM(current_value) AS DECIMAL(38, 12)) AS current_value
    FROM performance_report GROUP BY customer_id
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY current_value DESC, customer_id) AS INTEGER) AS rank, customer_id, current_value,
           CAST(current_value + ts - tb AS DECIMAL(38, 12)) AS "return"
    FROM s WHERE current_value IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 100
