WITH d AS (
    SELECT * FROM s_prices
    WHERE regexp_full_match(date, '\d{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
),
l AS (
    SELECT instrument_id, price, lag(price) OVER (PARTITION BY instrument_id ORDER BY date) AS prev_price FROM d
),
r AS (SELECT instrument_id, CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1 AS ret FROM l WHERE prev_price <> 0)
SELECT instrument_id, count(*) AS n_returns, avg(ret) AS mean_return, stddev_samp(ret) AS volatility,
       stddev_samp(ret) * sqrt(252) AS annualised_volatility
FROM r GROUP BY 1 HAVING count(*) >= 20
