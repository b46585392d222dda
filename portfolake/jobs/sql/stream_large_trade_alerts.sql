SELECT customer_id, execution_time, instrument_id, direction,
       CAST(CAST(execution_size AS DECIMAL(19, 6)) * execution_price AS DECIMAL(38, 12)) AS notional
FROM s_trades WHERE CAST(execution_size AS DECIMAL(19, 6)) * execution_price >= 100000
