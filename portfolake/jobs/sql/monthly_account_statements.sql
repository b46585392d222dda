WITH t AS (
    SELECT t.*, CAST(left(execution_time, 10) AS DATE) AS day FROM s_trades t JOIN kept_pairs USING (customer_id, instrument_id)
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
),
months AS (SELECT CAST(unnest(generate_series(DATE '2019-12-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS DATE) AS starts),
p AS (
    SELECT * FROM s_prices WHERE regexp_full_match(date, '\d{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
),
held AS (
    SELECT customer_id, instrument_id, starts, strftime(last_day(starts), '%Y%m%d') AS ends,
           sum(CASE direction WHEN 'BUY' THEN execution_size WHEN 'SELL' THEN -execution_size ELSE 0 END) AS quantity
    FROM t JOIN months ON day <= last_day(starts) GROUP BY ALL
),
positions AS (
    SELECT h.customer_id, h.instrument_id, starts, CAST(quantity AS DECIMAL(38, 6)) AS quantity, price,
           CAST(CAST(quantity AS DECIMAL(19, 6)) * price AS DECIMAL(38, 12)) AS value
    FROM (SELECT * FROM held WHERE quantity <> 0) h ASOF LEFT JOIN p ON h.instrument_id = p.instrument_id AND h.ends >= p.date
),
closing AS (
    SELECT customer_id, starts, coalesce(sum(value), 0) AS closing_value,
           list({'instrument_id': instrument_id, 'quantity': quantity, 'price': price, 'value': value} ORDER BY instrument_id) AS positions
    FROM positions GROUP BY 1, 2
),
flows AS (
    SELECT customer_id, date_trunc('month', day) AS starts,
           sum(CASE WHEN direction = 'BUY' THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS bought,
           sum(CASE WHEN direction = 'SELL' THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS sold
    FROM t GROUP BY 1, 2
),
filled AS (
    SELECT c.customer_id, m.starts, coalesce(o.closing_value, 0) AS opening_value, coalesce(bought, 0) AS bought, coalesce(sold, 0) AS sold,
           coalesce(e.closing_value, 0) AS closing_value, e.positions
    FROM (SELECT customer_id, min(starts) AS first FROM flows GROUP BY 1) c
    JOIN months m ON m.starts >= c.first AND m.starts >= DATE '2020-01-01'
    LEFT JOIN flows f ON f.customer_id = c.customer_id AND f.starts = m.starts
    LEFT JOIN closing e ON e.customer_id = c.customer_id AND e.starts = m.starts
    LEFT JOIN closing o ON o.customer_id = c.customer_id AND o.starts = m.starts - INTERVAL 1 MONTH
)
SELECT customer_id, strftime(starts, '%Y-%m') AS month, opening_value, bought, sold,
       closing_value + sold - opening_value - bought AS gain, closing_value, coalesce(positions, []) AS positions
FROM filled
