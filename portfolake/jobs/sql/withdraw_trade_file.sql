WITH bad AS (SELECT source_file FROM trades GROUP BY 1 ORDER BY count(*) DESC, source_file LIMIT 1),
removed AS (SELECT * FROM s_trades_src WHERE source_file IN (SELECT source_file FROM bad)),
others AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, execution_time ORDER BY landed_at, source_file, line_no) AS n
    FROM v_trades WHERE source_file NOT IN (SELECT source_file FROM bad)
)
SELECT 'removed' AS change, customer_id, execution_time, direction, execution_size, execution_price, instrument_id, source_file, line_no
FROM removed
UNION ALL
SELECT 'stored', customer_id, execution_time, direction, execution_size, execution_price, instrument_id, source_file, line_no
FROM others SEMI JOIN removed USING (customer_id, execution_time) WHERE n = 1
