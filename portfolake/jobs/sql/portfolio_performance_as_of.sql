WITH t AS (SELECT * FROM s_trades WHERE execution_time <> '' AND execution_time < '2020-07-01'),
lp AS (
    SELECT instrument_id, price AS latest_price
    FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY date DESC) AS rn FROM s_prices WHERE date <= '20200630')
    WHERE rn = 1
),
pt AS (
    SELECT customer_id, instrument_id,
           SUM(CASE WHEN direction = 'BUY' THEN execution_size ELSE 0 END) AS qty_buys,
           SUM(CASE WHEN direction = 'SELL' THEN execution_size ELSE 0 END) AS qty_sells,
           SUM(CASE WHEN direction = 'BUY' THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS total_buys,
           SUM(CASE WHEN direction = 'SELL' THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS total_sells
    FROM t GROUP BY 1, 2
),
v AS (
    SELECT pt.*, CAST(qty_buys - qty_sells AS DECIMAL(19, 6)) * lp.latest_price AS current_value
    FROM pt LEFT JOIN lp USING (instrument_id) WHERE qty_sells <= qty_buys
),
g AS (
    SELECT v.customer_id, i.instrument_type,
           CAST(SUM(qty_buys) AS DECIMAL(38, 6)) AS qty_buys, CAST(SUM(qty_sells) AS DECIMAL(38, 6)) AS qty_sells,
           CAST(SUM(total_buys) AS DECIMAL(38, 12)) AS total_buys, CAST(SUM(total_sells) AS DECIMAL(38, 12)) AS total_sells,
           CAST(SUM(current_value) AS DECIMAL(38, 12)) AS current_value
    FROM v LEFT JOIN s_instruments i USING (instrument_id) GROUP BY 1, 2
)
SELECT *, CAST(current_value + total_sells - total_buys AS DECIMAL(38, 12)) AS "return",
       CASE WHEN total_buys <> 0 AND current_value IS NOT NULL
            THEN 100 * (CAST(current_value + total_sells AS DOUBLE) / CAST(total_buys AS DOUBLE) - 1) END AS roi
FROM g ORDER BY customer_id, instrument_type
