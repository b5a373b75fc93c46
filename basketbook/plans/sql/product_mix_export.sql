SELECT * FROM product_mix
