WITH c_instruments AS (
    SELECT instrument_id, coalesce(instrument_type, '') AS instrument_type
    FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY source_file DESC, line_no DESC) AS n
          FROM instruments WHERE instrument_id IS NOT NULL)
    WHERE n = 1
),
c_prices AS (
    SELECT instrument_id, price AS latest_price
    FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY date DESC, source_file DESC, line_no DESC) AS n FROM v_prices)
    WHERE n = 1
),
c_trades AS (
    SELECT DISTINCT customer_id, execution_time, direction, execution_size, execution_price, instrument_id FROM v_trades
),
c_pairs AS (
    SELECT customer_id, instrument_id,
           sum(CASE WHEN direction = 'BUY' THEN execution_size ELSE 0 END) AS qty_buys,
           sum(CASE WHEN direction = 'SELL' THEN execution_size ELSE 0 END) AS qty_sells,
           sum(CASE WHEN direction = 'BUY' THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS total_buys,
           sum(CASE WHEN direction = 'SELL' THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS total_sells
    FROM c_trades GROUP BY 1, 2
),
corrected AS (
    SELECT customer_id, instrument_type, sum(qty_buys) AS qty_buys, sum(qty_sells) AS qty_sells, sum(total_buys) AS total_buys,
           sum(total_sells) AS total_sells, sum(CAST(qty_buys - qty_sells AS DECIMAL(19, 6)) * latest_price) AS current_value
    FROM c_pairs LEFT JOIN c_prices USING (instrument_id) LEFT JOIN c_instruments USING (instrument_id)
    WHERE qty_sells <= qty_buys GROUP BY 1, 2
)
SELECT coalesce(s.customer_id, c.customer_id) AS customer_id, coalesce(s.instrument_type, c.instrument_type) AS instrument_type,
       s.total_buys AS stored_total_buys, s.total_sells AS stored_total_sells, s.current_value AS stored_current_value,
       s."return" AS stored_return, c.total_buys AS corrected_total_buys, c.total_sells AS corrected_total_sells,
       c.current_value AS corrected_current_value, c.current_value + c.total_sells - c.total_buys AS corrected_return
FROM performance_report s FULL JOIN corrected c ON s.customer_id = c.customer_id AND s.instrument_type = c.instrument_type
WHERE s.customer_id IS NULL OR c.customer_id IS NULL
   OR (s.qty_buys, s.qty_sells, s.total_buys, s.total_sells) <> (c.qty_buys, c.qty_sells, c.total_buys, c.total_sells)
   OR s.current_value IS DISTINCT FROM c.current_value
