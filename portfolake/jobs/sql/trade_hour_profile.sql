SELECT i.instrument_type, CAST(substr(t.execution_time, 12, 2) AS INTEGER) AS hour, count(*) AS n_trades,
       CAST(SUM(CASE WHEN direction IN ('BUY', 'SELL') THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS DECIMAL(38, 12)) AS turnover
FROM s_trades t LEFT JOIN s_instruments i USING (instrument_id)
WHERE regexp_full_match(t.execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
GROUP BY 1, 2
