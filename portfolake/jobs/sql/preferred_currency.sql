WITH customers AS (SELECT DISTINCT customer_id FROM s_trades)
SELECT c.customer_id, right(CAST(c.customer_id AS VARCHAR), 1) AS last_digit, p.currency AS fav_currency,
       l.latest_price AS latest_rate
FROM customers c
LEFT JOIN s_prefixes p ON right(CAST(c.customer_id AS VARCHAR), 1) = p.last_digit
LEFT JOIN latest_rate l ON p.currency = l.currency
