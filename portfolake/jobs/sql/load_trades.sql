SELECT * FROM s_trades
