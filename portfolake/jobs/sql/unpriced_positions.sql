SELECT v.customer_id, v.instrument_id, i.instrument_type, CAST(v.current_qty AS DECIMAL(38, 6)) AS current_qty
FROM valued_pairs v LEFT JOIN s_instruments i USING (instrument_id)
WHERE v.latest_price IS NULL
