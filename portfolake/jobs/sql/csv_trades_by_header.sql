SELECT customer_id, coalesce(execution_time, '') AS execution_time, coalesce(direction, '') AS direction,
       execution_size, execution_price, instrument_id, source_file
FROM trades
