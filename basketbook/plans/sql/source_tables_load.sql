SELECT table_name, time::DATE AS date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       sum(elements)::BIGINT AS basket_elements
FROM (
    SELECT 'grocery_orders' AS table_name, creation_time AS time, order_id AS id,
           coalesce(len(product_ids), 0) AS elements
    FROM grocery_orders
    UNION ALL SELECT 'products', NULL, product_id, NULL FROM products
    UNION ALL SELECT 'user_actions', time, order_id, NULL FROM user_actions
    UNION ALL SELECT 'courier_actions', time, order_id, NULL FROM courier_actions
)
GROUP BY ALL
