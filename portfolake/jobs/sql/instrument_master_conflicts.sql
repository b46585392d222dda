WITH v AS (
    SELECT instrument_id, coalesce(sector_name, '') AS sector_name, coalesce(country_name, '') AS country_name,
           coalesce(index_name, '') AS index_name, coalesce(instrument_type, '') AS instrument_type, source_file, line_no,
           row_number() OVER (PARTITION BY instrument_id ORDER BY source_file, line_no) AS rn
    FROM instruments WHERE instrument_id IS NOT NULL
),
d AS (
    SELECT l.instrument_id, s.source_file AS stored_file, l.source_file AS ignored_file, l.line_no AS ignored_line,
           list_filter([
               CASE WHEN l.sector_name <> s.sector_name THEN 'sector_name' END,
               CASE WHEN l.country_name <> s.country_name THEN 'country_name' END,
               CASE WHEN l.index_name <> s.index_name THEN 'index_name' END,
               CASE WHEN l.instrument_type <> s.instrument_type THEN 'instrument_type' END
           ], lambda x: x IS NOT NULL) AS changed_columns
    FROM v l JOIN v s ON s.rn = 1 AND l.rn > 1 AND s.instrument_id = l.instrument_id
)
SELECT instrument_id, changed_columns, stored_file, ignored_file, ignored_line FROM d WHERE len(changed_columns) > 0
