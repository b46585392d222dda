WITH conv AS (
    SELECT DISTINCT r.*, p.currency AS fav_currency, l.latest_price AS currency_usd_price,
           CAST(round(CAST(r.current_value AS DECIMAL(20, 12)) * l.latest_price, 6) AS DECIMAL(38, 6)) AS current_value_fav_currency
    FROM performance_report r
    LEFT JOIN s_prefixes p ON right(CAST(r.customer_id AS VARCHAR), 1) = p.last_digit
    LEFT JOIN latest_rate l ON p.currency = l.currency
)
SELECT fav_currency, count(DISTINCT customer_id) AS n_customers,
       CAST(SUM(current_value) AS DECIMAL(38, 12)) AS current_value,
       CAST(SUM(current_value_fav_currency) AS DECIMAL(38, 6)) AS current_value_fav_currency
FROM conv GROUP BY fav_currency
