SELECT msg_offset, product_id,
    lag(price) OVER (PARTITION BY product_id ORDER BY msg_offset) AS old_price, price AS new_price
FROM valid_messages
WHERE price > 0
QUALIFY new_price * 5 <= old_price * 4
