-- What first-write-wins loads of the landed feeds store, stated in SQL.
-- Every other reference query in this folder is appended to these CTEs.
WITH
s_instruments AS (
    SELECT instrument_id,
           coalesce(sector_name, '') AS sector_name,
           coalesce(country_name, '') AS country_name,
           coalesce(index_name, '') AS index_name,
           coalesce(instrument_type, '') AS instrument_type
    FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY source_file, line_no) AS rn
          FROM instruments WHERE instrument_id IS NOT NULL)
    WHERE rn = 1
),
v_prices AS (
    SELECT coalesce(date, '') AS date, price, instrument_id, source_file, line_no
    FROM prices
    WHERE price IS NOT NULL AND instrument_id IS NOT NULL
      AND length(coalesce(date, '')) <= 8
      AND instrument_id IN (SELECT instrument_id FROM s_instruments)
),
s_prices_src AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, instrument_id ORDER BY source_file, line_no) AS rn
                   FROM v_prices)
    WHERE rn = 1
),
s_prices AS (SELECT date, price, instrument_id FROM s_prices_src),
v_trades AS (
    SELECT customer_id, coalesce(execution_time, '') AS execution_time, coalesce(direction, '') AS direction,
           execution_size, execution_price, instrument_id, source_file, line_no, landed_at
    FROM trades
    WHERE execution_size IS NOT NULL AND execution_price IS NOT NULL AND instrument_id IS NOT NULL
      AND instrument_id IN (SELECT instrument_id FROM s_instruments)
),
s_trades_src AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, execution_time
                                                ORDER BY landed_at, source_file, line_no) AS rn
                   FROM v_trades)
    WHERE rn = 1
),
s_trades AS (
    SELECT customer_id, execution_time, direction, execution_size, execution_price, instrument_id FROM s_trades_src
),
fx_parsed AS (
    SELECT payload_id, requested_at,
           CASE WHEN body IS NULL THEN 'body_missing'
                WHEN NOT json_valid(body) THEN 'body_not_json'
                WHEN json_type(json_extract(body, '$.data')) IS DISTINCT FROM 'OBJECT' THEN 'no_data_member'
           END AS payload_reason,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS data
    FROM fx_payloads
),
fx_days AS (
    SELECT payload_id, requested_at, data, unnest(json_keys(data)) AS date
    FROM fx_parsed WHERE payload_reason IS NULL
),
fx_day_maps AS (
    SELECT payload_id, requested_at, date, json_extract(data, '$."' || date || '"') AS day FROM fx_days
),
fx_cells AS (
    SELECT payload_id, requested_at, date, day,
           unnest(CASE WHEN json_type(day) = 'OBJECT' THEN json_keys(day) ELSE [] END) AS currency
    FROM fx_day_maps
),
fx_entries AS (
    SELECT payload_id, requested_at, date, currency, json_extract(day, '$."' || currency || '"') AS v
    FROM fx_cells
),
fx_typed AS (
    SELECT payload_id, requested_at, date, currency, json_type(v) AS vt,
           CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'HUGEINT')
                     THEN TRY_CAST(v::VARCHAR AS DECIMAL(18, 8))
                WHEN json_type(v) = 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$') AS DECIMAL(18, 8))
           END AS rate
    FROM fx_entries
),
fx_checked AS (
    SELECT *,
           CASE WHEN length(date) > 10 THEN 'date_too_long'
                WHEN length(currency) > 5 THEN 'currency_too_long'
                WHEN vt = 'NULL' THEN 'rate_missing'
                WHEN rate IS NULL THEN 'rate_not_numeric'
           END AS reason
    FROM fx_typed
    WHERE date BETWEEN '2020-01-02' AND '2020-12-30'
),
fx_candidates AS (
    SELECT payload_id, requested_at, date, currency, rate FROM fx_checked WHERE reason IS NULL
),
s_currencies AS (
    SELECT date, 'EUR' AS base_currency, currency, rate AS price
    FROM (SELECT *, row_number() OVER (PARTITION BY date, currency ORDER BY requested_at, payload_id) AS rn
          FROM fx_candidates)
    WHERE rn = 1
),
s_prefixes AS (
    SELECT last_digit, currency FROM prefixes
    WHERE last_digit IS NOT NULL AND currency IS NOT NULL AND length(last_digit) <= 1 AND length(currency) <= 5
),
latest_price AS (
    SELECT instrument_id, date, price AS latest_price
    FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY date DESC) AS rn FROM s_prices)
    WHERE rn = 1
),
latest_rate AS (
    SELECT currency, date, price AS latest_price
    FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY date DESC) AS rn FROM s_currencies)
    WHERE rn = 1
),
pair_totals AS (
    SELECT customer_id, instrument_id,
           SUM(CASE WHEN direction = 'BUY' THEN execution_size ELSE 0 END) AS qty_buys,
           SUM(CASE WHEN direction = 'SELL' THEN execution_size ELSE 0 END) AS qty_sells,
           SUM(CASE WHEN direction = 'BUY' THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS total_buys,
           SUM(CASE WHEN direction = 'SELL' THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS total_sells
    FROM s_trades GROUP BY customer_id, instrument_id
),
kept_pairs AS (
    SELECT *, qty_buys - qty_sells AS current_qty FROM pair_totals WHERE qty_sells <= qty_buys
),
valued_pairs AS (
    SELECT k.*, l.latest_price, CAST(k.current_qty AS DECIMAL(19, 6)) * l.latest_price AS current_value
    FROM kept_pairs k LEFT JOIN latest_price l USING (instrument_id)
),
performance AS (
    SELECT v.customer_id, i.instrument_type,
           CAST(SUM(qty_buys) AS DECIMAL(38, 6)) AS qty_buys,
           CAST(SUM(qty_sells) AS DECIMAL(38, 6)) AS qty_sells,
           CAST(SUM(total_buys) AS DECIMAL(38, 12)) AS total_buys,
           CAST(SUM(total_sells) AS DECIMAL(38, 12)) AS total_sells,
           CAST(SUM(current_value) AS DECIMAL(38, 12)) AS current_value
    FROM valued_pairs v LEFT JOIN s_instruments i USING (instrument_id)
    GROUP BY v.customer_id, i.instrument_type
),
performance_report AS (
    SELECT customer_id, instrument_type, qty_buys, qty_sells, total_buys, total_sells, current_value,
           CAST(current_value + total_sells - total_buys AS DECIMAL(38, 12)) AS "return",
           CASE WHEN total_buys <> 0 AND current_value IS NOT NULL
                THEN 100 * (CAST(current_value + total_sells AS DOUBLE) / CAST(total_buys AS DOUBLE) - 1) END AS roi
    FROM performance
)
