WITH t AS (
    SELECT customer_id, instrument_id, landed_at, CAST(execution_time AS TIMESTAMP) AS executed_at,
           CASE direction WHEN 'BUY' THEN execution_size WHEN 'SELL' THEN -execution_size ELSE 0 END AS qty
    FROM s_trades_src WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
),
months AS (
    SELECT CAST(m AS TIMESTAMP) AS starts, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS ends
    FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH)) AS m)
),
positions AS (
    SELECT strftime(starts, '%Y-%m') AS month, strftime(ends - INTERVAL 1 DAY, '%Y%m%d') AS last_day, customer_id, instrument_id,
           coalesce(sum(qty) FILTER (landed_at < ends), 0) AS reported_qty, sum(qty) AS restated_qty
    FROM t JOIN months ON executed_at < ends GROUP BY ALL
),
dated AS (
    SELECT * FROM s_prices WHERE regexp_full_match(date, '\d{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
),
wrong AS (SELECT * FROM positions WHERE reported_qty <> restated_qty)
SELECT month, customer_id, w.instrument_id, CAST(reported_qty AS DECIMAL(38, 6)) AS reported_qty,
       CAST(restated_qty AS DECIMAL(38, 6)) AS restated_qty, price,
       CAST(CAST(restated_qty - reported_qty AS DECIMAL(19, 6)) * price AS DECIMAL(38, 12)) AS value_change
FROM wrong w ASOF LEFT JOIN dated p ON w.instrument_id = p.instrument_id AND w.last_day >= p.date
