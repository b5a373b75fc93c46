WITH RECURSIVE link AS (
    SELECT unnest([product_a, product_b]) AS reached, unnest([product_b, product_a]) AS neighbour
    FROM product_pair
    WHERE pair_orders >= 5 AND 20 * pair_orders >= orders_a + orders_b - pair_orders
),
chain AS (
    SELECT product_id, product_id AS reached FROM products
    UNION
    SELECT product_id, neighbour FROM chain JOIN link USING (reached)
)
SELECT product_id, family_id, count(*) OVER kin AS family_size,
       sum(revenue) OVER kin AS family_revenue
FROM (SELECT product_id, min(reached) AS family_id FROM chain GROUP BY product_id)
JOIN product_sale USING (product_id)
WINDOW kin AS (PARTITION BY family_id)
