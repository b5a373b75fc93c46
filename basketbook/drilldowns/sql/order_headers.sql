SELECT * FROM order_header
