SELECT order_id, coalesce(revenue, 0) AS amount
FROM grocery_orders LEFT JOIN basket USING (order_id)
