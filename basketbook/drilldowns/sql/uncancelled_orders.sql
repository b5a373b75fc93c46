SELECT order_id, creation_time FROM grocery_orders ANTI JOIN cancelled USING (order_id)
