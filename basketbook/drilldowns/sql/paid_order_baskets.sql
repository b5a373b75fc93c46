SELECT * FROM grocery_orders SEMI JOIN paid USING (order_id)
