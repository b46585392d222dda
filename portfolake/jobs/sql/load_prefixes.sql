SELECT * FROM s_prefixes
