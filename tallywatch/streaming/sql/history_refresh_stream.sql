SELECT * FROM history_load
