SELECT row_seq, file_name, reason FROM checked_rows WHERE reason IS NOT NULL
