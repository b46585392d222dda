SELECT * FROM s_instruments
