SELECT payload_id, CAST(NULL AS VARCHAR) AS date, CAST(NULL AS VARCHAR) AS currency, payload_reason AS reason
FROM fx_parsed WHERE payload_reason IS NOT NULL
UNION ALL
SELECT payload_id, date, currency, reason FROM fx_checked WHERE reason IS NOT NULL
