WITH dated AS (
    SELECT instrument_id, try_strptime(date, '%Y%m%d')::DATE AS d FROM s_prices
    WHERE regexp_full_match(date, '\d{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
),
ref AS (SELECT max(d) AS r FROM dated),
latest AS (SELECT instrument_id, max(d) AS l FROM dated GROUP BY 1)
SELECT i.instrument_id, i.instrument_type, strftime(l.l, '%Y%m%d') AS latest_date,
       CAST(date_diff('day', l.l, (SELECT r FROM ref)) AS INTEGER) AS days_stale
FROM s_instruments i LEFT JOIN latest l USING (instrument_id)
WHERE l.l IS NULL OR date_diff('day', l.l, (SELECT r FROM ref)) > 10
