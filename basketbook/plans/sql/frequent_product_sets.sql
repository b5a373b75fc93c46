WITH RECURSIVE holder AS (
    SELECT order_id, [product_id] AS members, coalesce(price, 0)::DECIMAL(18, 2) AS set_price
    FROM set_member
    UNION ALL
    SELECT order_id, list_append(members, product_id), set_price + coalesce(price, 0)
    FROM holder JOIN set_member USING (order_id)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id)
            >= (SELECT greatest(10, count(DISTINCT order_id) / 500) FROM set_member)
)
SELECT array_to_string(members, ',') AS product_set, len(members) AS set_size,
       count(*) AS paid_orders, set_price
FROM holder
WHERE len(members) > 1
GROUP BY members, set_price
