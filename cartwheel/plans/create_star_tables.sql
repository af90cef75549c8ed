WITH described AS (
    SELECT 'dim_productos' AS table_name, unnest(list(column_name)) AS column_name,
        unnest(list(column_type)) AS type, generate_subscripts(list(column_name), 1) AS position,
        (SELECT count(*) FROM dim_productos) AS row_count
    FROM (DESCRIBE dim_productos)
    UNION ALL
    SELECT 'dim_usuarios', unnest(list(column_name)), unnest(list(column_type)),
        generate_subscripts(list(column_name), 1), (SELECT count(*) FROM dim_usuarios)
    FROM (DESCRIBE dim_usuarios)
    UNION ALL
    SELECT 'fact_eventos', unnest(list(column_name)), unnest(list(column_type)),
        generate_subscripts(list(column_name), 1), (SELECT count(*) FROM fact_eventos)
    FROM (DESCRIBE fact_eventos)
)
SELECT table_name, column_name, position::INT AS position,
    CASE type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(type)
    END AS data_type,
    row_count
FROM described
