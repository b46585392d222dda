WITH t AS (
    SELECT *, strptime(execution_time, '%Y-%m-%d %H:%M:%S.%f') AS ex FROM trades
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
)
SELECT customer_id, execution_time, instrument_id, source_file, line_no, landed_at,
       (epoch_us(landed_at) - epoch_us(ex)) / 3600000000.0 AS delay_hours
FROM t WHERE (epoch_us(landed_at) - epoch_us(ex)) / 3600000000.0 > 24
