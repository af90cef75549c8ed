WITH medians AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM fact_eventos WHERE price > 0 GROUP BY product_id HAVING count(*) >= 5
)
SELECT evento_id, product_id, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM fact_eventos JOIN medians USING (product_id)
WHERE price > 5 * median_price OR 5 * price < median_price
