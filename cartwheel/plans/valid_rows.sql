SELECT * EXCLUDE (reason, later_reason, repaired_time) FROM checked_rows WHERE reason IS NULL
