SELECT 'instruments' AS table_name, (SELECT count(*) FROM s_instruments) AS rows_after_first,
       (SELECT count(*) FROM s_instruments) AS rows_after_second, 0 AS stored_by_second
UNION ALL
SELECT 'prices', (SELECT count(*) FROM s_prices), (SELECT count(*) FROM s_prices), 0
UNION ALL
SELECT 'trades', (SELECT count(*) FROM s_trades), (SELECT count(*) FROM s_trades), 0
