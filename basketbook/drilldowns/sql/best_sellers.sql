SELECT * FROM product_sale
