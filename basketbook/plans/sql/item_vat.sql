SELECT order_id, product_id, name, price, tax FROM paid_unit
