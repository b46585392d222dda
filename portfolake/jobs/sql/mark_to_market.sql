SELECT customer_id, instrument_id, CAST(current_qty AS DECIMAL(38, 6)) AS current_qty, latest_price,
       CAST(current_value AS DECIMAL(38, 12)) AS current_value
FROM valued_pairs
