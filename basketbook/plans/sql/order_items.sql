SELECT order_id, creation_time, product_id, name, price FROM unit WHERE is_listed
