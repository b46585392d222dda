WITH t AS (
    SELECT s.*, date_trunc('hour', strptime(s.execution_time, '%Y-%m-%d %H:%M:%S.%f')) AS ws, s.landed_at AS la
    FROM s_trades_src s
    WHERE regexp_full_match(s.execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
)
SELECT instrument_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS n_trades,
       CAST(SUM(CASE WHEN direction = 'BUY' THEN execution_size ELSE 0 END) AS DECIMAL(38, 6)) AS buy_qty,
       CAST(SUM(CASE WHEN direction = 'SELL' THEN execution_size ELSE 0 END) AS DECIMAL(38, 6)) AS sell_qty,
       CAST(SUM(CASE WHEN direction IN ('BUY', 'SELL') THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS DECIMAL(38, 12)) AS turnover
FROM t WHERE la <= ws + INTERVAL 49 HOUR
GROUP BY 1, 2, 3
