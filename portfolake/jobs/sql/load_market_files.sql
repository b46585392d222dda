SELECT 'instruments' AS table_name, (SELECT count(*) FROM instruments) AS rows_read,
       (SELECT count(*) FROM instruments WHERE instrument_id IS NULL) AS rows_rejected,
       (SELECT count(*) FROM instruments WHERE instrument_id IS NOT NULL) - (SELECT count(*) FROM s_instruments) AS rows_skipped,
       (SELECT count(*) FROM s_instruments) AS rows_stored
UNION ALL
SELECT 'prices', (SELECT count(*) FROM prices), (SELECT count(*) FROM prices) - (SELECT count(*) FROM v_prices),
       (SELECT count(*) FROM v_prices) - (SELECT count(*) FROM s_prices), (SELECT count(*) FROM s_prices)
UNION ALL
SELECT 'trades', (SELECT count(*) FROM trades), (SELECT count(*) FROM trades) - (SELECT count(*) FROM v_trades),
       (SELECT count(*) FROM v_trades) - (SELECT count(*) FROM s_trades), (SELECT count(*) FROM s_trades)
