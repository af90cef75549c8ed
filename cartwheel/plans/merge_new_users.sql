SELECT user_id, user_id NOT IN (SELECT user_id FROM dim_usuarios) AS is_new
FROM (
    SELECT user_id FROM dim_usuarios
    UNION SELECT user_id FROM valid_rows
    UNION SELECT user_id FROM valid_messages
)
