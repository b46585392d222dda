WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, instrument_id ORDER BY source_file, line_no) AS rn FROM v_prices
)
SELECT l.date, l.instrument_id, s.price AS stored_price, l.price AS ignored_price, s.source_file AS stored_file,
       l.source_file AS ignored_file, l.line_no AS ignored_line
FROM ranked l JOIN ranked s ON s.rn = 1 AND l.rn > 1 AND s.date = l.date AND s.instrument_id = l.instrument_id
WHERE l.price <> s.price
