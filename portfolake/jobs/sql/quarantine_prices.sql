WITH checked AS (
    SELECT p.date, p.price, p.instrument_id, p.source_file, p.line_no,
           list_filter([
               CASE WHEN p.price IS NULL THEN 'missing_price' END,
               CASE WHEN p.instrument_id IS NULL THEN 'missing_instrument_id' END,
               CASE WHEN length(coalesce(p.date, '')) > 8 THEN 'date_too_long' END,
               CASE WHEN p.instrument_id IS NOT NULL AND i.instrument_id IS NULL THEN 'unknown_instrument_id' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM prices p LEFT JOIN s_instruments i ON p.instrument_id = i.instrument_id
)
SELECT * FROM checked WHERE len(reasons) > 0
