SELECT * FROM connection_changes
