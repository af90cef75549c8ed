WITH appended AS (
    SELECT 'dim_productos' AS table_name, product_id AS key_value,
        (SELECT count(*) FROM dim_productos d WHERE d.product_id = v.product_id) AS stored_rows,
        count(DISTINCT file_name) AS files, min(file_name) AS first_file
    FROM valid_rows v GROUP BY product_id
    UNION ALL
    SELECT 'dim_usuarios', user_id, (SELECT count(*) FROM dim_usuarios d WHERE d.user_id = v.user_id),
        count(DISTINCT file_name), min(file_name)
    FROM valid_rows v GROUP BY user_id
)
SELECT * FROM appended WHERE stored_rows + files > 1
