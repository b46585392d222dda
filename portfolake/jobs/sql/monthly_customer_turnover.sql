WITH amounts AS (
    SELECT customer_id, execution_time,
           CASE WHEN direction IN ('BUY', 'SELL') THEN CAST(execution_size AS DECIMAL(19, 6)) * execution_price ELSE 0 END AS amt
    FROM s_trades
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
),
pivoted AS (
    SELECT customer_id,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '01' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m01,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '02' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m02,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '03' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m03,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '04' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m04,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '05' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m05,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '06' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m06,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '07' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m07,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '08' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m08,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '09' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m09,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '10' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m10,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '11' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m11,
       CAST(SUM(CASE WHEN left(execution_time, 4) = '2020' AND substr(execution_time, 6, 2) = '12' THEN amt ELSE 0 END) AS DECIMAL(38, 12)) AS m12
    FROM amounts GROUP BY customer_id
)
SELECT *, CAST(m01 + m02 + m03 + m04 + m05 + m06 + m07 + m08 + m09 + m10 + m11 + m12 AS DECIMAL(38, 12)) AS total FROM pivoted
