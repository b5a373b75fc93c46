SELECT product_id, name, price FROM products
