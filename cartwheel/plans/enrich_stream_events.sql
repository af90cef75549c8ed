SELECT * FROM enriched_messages
