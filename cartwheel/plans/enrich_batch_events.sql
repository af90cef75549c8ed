SELECT * EXCLUDE (file_name) FROM enriched_rows
