SELECT * FROM latest_price
