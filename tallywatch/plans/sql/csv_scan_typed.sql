SELECT * EXCLUDE (file_name) FROM csv_records
