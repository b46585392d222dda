WITH d AS (
    SELECT customer_id, instrument_id, left(execution_time, 10) AS trade_date,
           CAST(SUM(CASE WHEN direction = 'BUY' THEN execution_size WHEN direction = 'SELL' THEN -execution_size ELSE 0 END) AS DECIMAL(38, 6)) AS net_change
    FROM s_trades
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
    GROUP BY 1, 2, 3
)
SELECT *, CAST(SUM(net_change) OVER (PARTITION BY customer_id, instrument_id ORDER BY trade_date) AS DECIMAL(38, 6)) AS position_qty
FROM d
