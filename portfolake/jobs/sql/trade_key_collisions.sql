WITH k AS (
    SELECT customer_id, execution_time, count(*) AS n_rows,
           count(DISTINCT (direction, execution_size, execution_price, instrument_id)) AS n_variants,
           arg_min(instrument_id, (landed_at, source_file, line_no)) AS kept_instrument_id
    FROM v_trades GROUP BY 1, 2
)
SELECT * FROM k WHERE n_variants > 1
