SELECT instrument_id, left(execution_time, 10) AS trade_date, count(*) AS n_trades,
       count(DISTINCT customer_id) AS n_customers,
       CAST(SUM(CASE WHEN direction = 'BUY' THEN execution_size ELSE 0 END) AS DECIMAL(38, 6)) AS buy_qty,
       CAST(SUM(CASE WHEN direction = 'SELL' THEN execution_size ELSE 0 END) AS DECIMAL(38, 6)) AS sell_qty,
       CAST(SUM(CASE WHEN direction IN ('BUY', 'SELL') THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS DECIMAL(38, 12)) AS turnover
FROM s_trades
WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
GROUP BY 1, 2
