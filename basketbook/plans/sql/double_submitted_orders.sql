WITH placer AS (
    SELECT DISTINCT ON (order_id) order_id, user_id
    FROM user_actions
    WHERE user_id IS NOT NULL
    ORDER BY order_id, time NULLS LAST, user_id
)
SELECT order_id, placer.user_id, lag(order_id) OVER alike AS previous_order_id,
       date_sub('second', lag(creation_time) OVER alike, creation_time) AS gap_seconds,
       paid.order_id IS NOT NULL AND lag(paid.order_id) OVER alike IS NOT NULL AS both_paid
FROM grocery_orders JOIN placer USING (order_id) LEFT JOIN paid USING (order_id)
WHERE creation_time IS NOT NULL AND len(product_ids) > 0
WINDOW alike AS (
    PARTITION BY placer.user_id, list_sort(product_ids) ORDER BY creation_time, order_id
)
QUALIFY creation_time <= lag(creation_time) OVER alike + INTERVAL 120 SECONDS
