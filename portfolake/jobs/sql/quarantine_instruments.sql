SELECT instrument_id, sector_name, country_name, index_name, instrument_type, source_file, line_no,
       ['missing_instrument_id'] AS reasons
FROM instruments WHERE instrument_id IS NULL
