WITH existing AS (
    SELECT DISTINCT customer_id, execution_time FROM v_trades WHERE landed_at < TIMESTAMP '2020-07-01 00:00:00'
),
batch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, execution_time
                                                ORDER BY landed_at, source_file, line_no) AS rn
                   FROM v_trades WHERE landed_at >= TIMESTAMP '2020-07-01 00:00:00')
    WHERE rn = 1
)
SELECT customer_id, execution_time, direction, execution_size, execution_price, instrument_id
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.customer_id = b.customer_id AND e.execution_time = b.execution_time)
