WITH dated AS (
    SELECT customer_id, left(execution_time, 7) AS month FROM s_trades
    WHERE regexp_full_match(execution_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM dated GROUP BY customer_id)
SELECT c.cohort_month, d.month AS activity_month, count(DISTINCT d.customer_id) AS n_customers, count(*) AS n_trades
FROM dated d JOIN cohort c USING (customer_id)
GROUP BY 1, 2
