WITH winner AS (
    SELECT * FROM exported_order QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
)
SELECT order_id, winner.creation_time, winner.product_ids,
       CASE WHEN original.order_id IS NULL THEN 'inserted'
            WHEN original.creation_time IS DISTINCT FROM winner.creation_time
                 OR original.product_ids IS DISTINCT FROM winner.product_ids THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM winner LEFT JOIN grocery_orders AS original USING (order_id)
UNION ALL
SELECT *, 'unchanged' FROM grocery_orders ANTI JOIN winner USING (order_id)
