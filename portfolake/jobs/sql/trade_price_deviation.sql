WITH t AS (
    SELECT *, CAST(left(execution_time, 10) AS DATE) AS day FROM s_trades
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
),
p AS (
    SELECT instrument_id, date, price, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM s_prices
    WHERE regexp_full_match(date, '\d{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
)
SELECT t.customer_id, t.execution_time, t.instrument_id, t.execution_price, p.date AS ref_date, p.price AS ref_price,
       CAST(t.execution_price AS DOUBLE) / CAST(p.price AS DOUBLE) - 1 AS deviation
FROM t ASOF JOIN p ON t.instrument_id = p.instrument_id AND t.day > p.day
WHERE p.price <> 0
