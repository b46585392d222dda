WITH per AS (
    SELECT left(execution_time, 7) AS month, instrument_id,
           CAST(SUM(CASE WHEN direction IN ('BUY', 'SELL') THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END) AS DECIMAL(38, 12)) AS turnover
    FROM s_trades
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY turnover DESC, instrument_id) AS INTEGER) AS rank FROM per
)
SELECT month, rank, instrument_id, turnover FROM ranked WHERE rank <= 10
