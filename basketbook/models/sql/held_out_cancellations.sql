SELECT order_id, cancelled.order_id IS NOT NULL
FROM grocery_orders LEFT JOIN cancelled USING (order_id)
WHERE creation_time >= '2022-10-01'
