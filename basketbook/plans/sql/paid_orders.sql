SELECT order_id FROM paid
