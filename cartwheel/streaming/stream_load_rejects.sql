SELECT msg_offset, reason FROM checked_messages WHERE reason IS NOT NULL
