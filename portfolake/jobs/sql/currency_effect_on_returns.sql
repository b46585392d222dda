WITH p AS (
    SELECT instrument_id, price, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM s_prices
    WHERE regexp_full_match(date, '\d{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
),
t AS (
    SELECT t.*, CAST(left(execution_time, 10) AS DATE) AS day,
           CAST(CAST(execution_size AS DECIMAL(19, 6)) * execution_price AS DECIMAL(24, 12)) AS amount
    FROM s_trades t JOIN kept_pairs USING (customer_id, instrument_id)
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
      AND CAST(left(execution_time, 10) AS DATE) <= (SELECT max(day) FROM p)
),
held AS (
    SELECT customer_id, instrument_id, sum(CASE direction WHEN 'BUY' THEN execution_size WHEN 'SELL' THEN -execution_size ELSE 0 END) AS qty,
           sum(CASE WHEN direction = 'BUY' THEN amount ELSE 0 END) AS bought, sum(CASE WHEN direction = 'SELL' THEN amount ELSE 0 END) AS sold
    FROM t GROUP BY 1, 2
),
totals AS (
    SELECT customer_id, coalesce(sum(CAST(qty AS DECIMAL(19, 6)) * price), 0) AS value, sum(bought) AS bought, sum(sold) AS sold
    FROM held LEFT JOIN (SELECT instrument_id, arg_max(price, day) AS price FROM p GROUP BY 1) USING (instrument_id) GROUP BY 1
),
currencies AS (SELECT DISTINCT last_digit, currency AS fav_currency, latest_price AS latest_rate FROM s_prefixes LEFT JOIN latest_rate USING (currency)),
d AS (SELECT currency, price, CAST(date AS DATE) AS day FROM s_currencies),
days AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2020-12-30', INTERVAL 1 DAY)) AS DATE) AS day),
rates AS (
    SELECT c.currency AS fav_currency, c.day, d.price AS rate
    FROM (SELECT * FROM (SELECT DISTINCT currency FROM d), days) c ASOF JOIN d ON c.currency = d.currency AND c.day >= d.day
),
flows AS (
    SELECT customer_id, fav_currency,
           CASE WHEN count(*) FILTER (direction = 'BUY' AND rate IS NULL) = 0 THEN coalesce(sum(a) FILTER (direction = 'BUY'), 0) END AS bought_fav,
           CASE WHEN count(*) FILTER (direction = 'SELL' AND rate IS NULL) = 0 THEN coalesce(sum(a) FILTER (direction = 'SELL'), 0) END AS sold_fav
    FROM (SELECT t.*, fav_currency, rate, round(amount * CAST(rate AS DECIMAL(14, 8)), 6) AS a
          FROM t JOIN currencies ON right(CAST(customer_id AS VARCHAR), 1) = last_digit LEFT JOIN rates USING (fav_currency, day))
    GROUP BY 1, 2
),
figures AS (
    SELECT customer_id, fav_currency, CAST(bought_fav AS DECIMAL(38, 6)) AS bought_fav, CAST(sold_fav AS DECIMAL(38, 6)) AS sold_fav,
           CAST(round(CAST(value AS DECIMAL(24, 12)) * CAST(latest_rate AS DECIMAL(14, 8)), 6) AS DECIMAL(38, 6)) AS value_fav,
           CAST(round(CAST(value + sold - bought AS DECIMAL(24, 12)) * CAST(latest_rate AS DECIMAL(14, 8)), 6) AS DECIMAL(38, 6)) AS price_effect
    FROM totals JOIN currencies ON right(CAST(customer_id AS VARCHAR), 1) = last_digit LEFT JOIN flows USING (customer_id, fav_currency)
)
SELECT customer_id, fav_currency, bought_fav, sold_fav, value_fav, value_fav + sold_fav - bought_fav AS return_fav, price_effect,
       value_fav + sold_fav - bought_fav - price_effect AS currency_effect
FROM figures
