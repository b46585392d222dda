WITH kept_trades AS (
    SELECT t.* FROM s_trades t JOIN kept_pairs k USING (customer_id, instrument_id)
    WHERE regexp_full_match(t.execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
),
hist AS (
    SELECT customer_id, instrument_id, CAST(trade_date AS DATE) AS day,
           SUM(net) OVER (PARTITION BY customer_id, instrument_id ORDER BY trade_date) AS qty
    FROM (SELECT customer_id, instrument_id, left(execution_time, 10) AS trade_date,
                 SUM(CASE WHEN direction = 'BUY' THEN execution_size WHEN direction = 'SELL' THEN -execution_size ELSE 0 END) AS net
          FROM kept_trades GROUP BY 1, 2, 3)
),
p AS (
    SELECT instrument_id, price, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM s_prices
    WHERE regexp_full_match(date, '\d{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
),
cal AS (SELECT DISTINCT day FROM p),
firsts AS (SELECT customer_id, min(day) AS first_day FROM hist GROUP BY 1),
pairs AS (SELECT DISTINCT customer_id, instrument_id FROM hist),
grid AS (
    SELECT pr.customer_id, pr.instrument_id, c.day
    FROM pairs pr JOIN firsts f USING (customer_id) JOIN cal c ON c.day >= f.first_day
),
with_qty AS (
    SELECT g.customer_id, g.instrument_id, g.day, h.qty
    FROM grid g ASOF JOIN hist h ON g.customer_id = h.customer_id AND g.instrument_id = h.instrument_id AND g.day >= h.day
),
with_price AS (
    SELECT q.*, p.price FROM with_qty q ASOF JOIN p ON q.instrument_id = p.instrument_id AND q.day >= p.day
),
vals AS (
    SELECT customer_id, day,
           SUM(CASE WHEN qty <> 0 THEN CAST(qty AS DECIMAL(19, 6)) * price END) AS mv,
           count(CASE WHEN qty <> 0 THEN 1 END) AS n
    FROM with_price GROUP BY 1, 2
),
days AS (SELECT f.customer_id, c.day FROM firsts f JOIN cal c ON c.day >= f.first_day)
SELECT d.customer_id, strftime(d.day, '%Y%m%d') AS date,
       CAST(coalesce(v.mv, 0) AS DECIMAL(38, 12)) AS market_value, CAST(coalesce(v.n, 0) AS BIGINT) AS n_positions
FROM days d LEFT JOIN vals v USING (customer_id, day)
