SELECT * EXCLUDE (reason) FROM checked_messages WHERE reason IS NULL
