SELECT order_id, creation_time, delivered_at
FROM grocery_orders JOIN first_delivery USING (order_id) JOIN cancelled USING (order_id)
WHERE delivered_at IS NOT NULL
