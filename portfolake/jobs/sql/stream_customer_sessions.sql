WITH t AS (
    SELECT customer_id, strptime(execution_time, '%Y-%m-%d %H:%M:%S.%f') AS ts,
           CASE WHEN direction IN ('BUY', 'SELL') THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END AS amt
    FROM s_trades
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
),
g AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM t
),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY customer_id ORDER BY ts) AS sid FROM g)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_trades,
       CAST(SUM(amt) AS DECIMAL(38, 12)) AS turnover
FROM s GROUP BY customer_id, sid
