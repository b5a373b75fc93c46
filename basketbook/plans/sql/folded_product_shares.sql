SELECT product_name AS name, revenue, share_in_revenue AS share FROM product_mix
