SELECT a.date, a.currency AS from_currency, b.currency AS to_currency, CAST(b.price AS DOUBLE) / CAST(a.price AS DOUBLE) AS rate
FROM s_currencies a JOIN s_currencies b ON a.date = b.date AND a.currency <> b.currency
WHERE a.price <> 0 AND b.price <> 0
