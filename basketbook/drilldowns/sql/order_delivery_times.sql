SELECT order_id, creation_time, delivered_at
FROM grocery_orders LEFT JOIN first_delivery USING (order_id)
