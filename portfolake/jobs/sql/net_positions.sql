SELECT customer_id, instrument_id,
       CAST(qty_buys AS DECIMAL(38, 6)) AS qty_buys, CAST(qty_sells AS DECIMAL(38, 6)) AS qty_sells,
       CAST(total_buys AS DECIMAL(38, 12)) AS total_buys, CAST(total_sells AS DECIMAL(38, 12)) AS total_sells,
       CAST(current_qty AS DECIMAL(38, 6)) AS current_qty
FROM kept_pairs
