SELECT order_id, creation_time, product_ids FROM grocery_orders
