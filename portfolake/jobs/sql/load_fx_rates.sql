SELECT * FROM s_currencies
