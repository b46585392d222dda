WITH d AS (
    SELECT currency, date, price, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day FROM s_currencies
    WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
),
firsts AS (SELECT currency, min(day) AS first_day FROM d GROUP BY 1),
cal AS (
    SELECT currency, CAST(unnest(generate_series(first_day, DATE '2020-12-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM firsts WHERE first_day <= DATE '2020-12-30'
)
SELECT c.currency, strftime(c.day, '%Y-%m-%d') AS date, d.price AS rate, d.date AS source_date, d.day <> c.day AS filled
FROM cal c ASOF JOIN d ON c.currency = d.currency AND c.day >= d.day
