WITH counts AS (
    SELECT product_id, attribute, value, count(*) AS copies
    FROM (SELECT product_id, lower(brand) AS brand, category_code FROM valid_rows)
    UNPIVOT (value FOR attribute IN (brand, category_code))
    GROUP BY ALL
)
SELECT product_id, attribute, count(*) AS value_count, sum(copies)::BIGINT AS row_count,
    first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_rows
FROM counts
GROUP BY ALL
HAVING count(*) > 1
