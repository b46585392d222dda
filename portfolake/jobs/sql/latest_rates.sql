SELECT * FROM latest_rate
