SELECT * FROM s_prices
