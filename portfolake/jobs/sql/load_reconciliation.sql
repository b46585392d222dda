WITH per_file AS (
    SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows_read FROM trades GROUP BY source_file
),
valid_per_file AS (SELECT source_file, count(*) AS n FROM v_trades GROUP BY source_file),
stored_per_file AS (SELECT source_file, count(*) AS n FROM s_trades_src GROUP BY source_file)
SELECT f.source_file, f.landed_at, CAST(f.rows_read AS BIGINT) AS rows_read,
       CAST(f.rows_read - coalesce(v.n, 0) AS BIGINT) AS rows_rejected,
       CAST(coalesce(v.n, 0) - coalesce(s.n, 0) AS BIGINT) AS rows_skipped,
       CAST(coalesce(s.n, 0) AS BIGINT) AS rows_stored
FROM per_file f LEFT JOIN valid_per_file v USING (source_file) LEFT JOIN stored_per_file s USING (source_file)
