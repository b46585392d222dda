WITH early AS (
    SELECT DISTINCT instrument_id FROM instruments
    WHERE instrument_id IS NOT NULL AND source_file = (SELECT min(source_file) FROM instruments)
),
at_first AS (SELECT DISTINCT customer_id, execution_time FROM v_trades WHERE instrument_id IN (SELECT instrument_id FROM early)),
again AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, execution_time ORDER BY landed_at, source_file, line_no) AS n
    FROM v_trades WHERE instrument_id NOT IN (SELECT instrument_id FROM early)
)
SELECT customer_id, execution_time, direction, execution_size, execution_price, instrument_id, source_file, line_no
FROM again ANTI JOIN at_first USING (customer_id, execution_time)
WHERE n = 1
