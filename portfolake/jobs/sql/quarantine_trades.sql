WITH checked AS (
    SELECT t.customer_id, t.execution_time, t.direction, t.execution_size, t.execution_price, t.instrument_id,
           t.source_file, t.line_no,
           list_filter([
               CASE WHEN t.execution_size IS NULL THEN 'missing_execution_size' END,
               CASE WHEN t.execution_price IS NULL THEN 'missing_execution_price' END,
               CASE WHEN t.instrument_id IS NULL THEN 'missing_instrument_id' END,
               CASE WHEN t.instrument_id IS NOT NULL AND i.instrument_id IS NULL THEN 'unknown_instrument_id' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM trades t LEFT JOIN s_instruments i ON t.instrument_id = i.instrument_id
)
SELECT * FROM checked WHERE len(reasons) > 0
