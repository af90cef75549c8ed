WITH spellings AS (
    SELECT lower(brand) AS brand_clean, count(*) AS row_count
    FROM valid_rows WHERE brand IS NOT NULL GROUP BY ALL
)
SELECT brand_clean, row_count,
    first(brand_clean) OVER (alike ORDER BY row_count DESC, brand_clean) AS suggested
FROM spellings
WINDOW alike AS (PARTITION BY strip_accents(trim(brand_clean, ' ')))
QUALIFY count(*) OVER alike > 1
