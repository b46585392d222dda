SELECT payload_id, date, currency, rate FROM fx_typed
