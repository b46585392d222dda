WITH held AS (SELECT customer_id, instrument_id FROM kept_pairs WHERE current_qty > 0),
holders AS (SELECT instrument_id, count(*) AS n FROM held GROUP BY 1),
common AS (
    SELECT a.instrument_id, b.instrument_id AS other_id, count(*) AS n_common
    FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.instrument_id <> b.instrument_id GROUP BY 1, 2
),
shares AS (
    SELECT c.*, c.n_common / (x.n + y.n - c.n_common) AS jaccard
    FROM common c JOIN holders x USING (instrument_id) JOIN holders y ON y.instrument_id = c.other_id
)
SELECT instrument_id, CAST(rank AS INTEGER) AS rank, other_id, n_common, jaccard
FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY jaccard DESC, n_common DESC, other_id) AS rank FROM shares)
WHERE rank <= 10
