SELECT payload_id, requested_at, date, currency, 'EUR' AS base_currency, rate FROM fx_typed
