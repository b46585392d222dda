WITH d AS (
    SELECT * FROM s_prices
    WHERE regexp_full_match(date, '\d{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
),
l AS (
    SELECT instrument_id, date, lag(date) OVER w AS prev_date, price, lag(price) OVER w AS prev_price
    FROM d WINDOW w AS (PARTITION BY instrument_id ORDER BY date)
)
SELECT *, CASE WHEN prev_price <> 0 THEN CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1 END AS daily_return
FROM l WHERE prev_date IS NOT NULL
