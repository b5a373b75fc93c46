SELECT *, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT order_id) FROM set_member) / (orders_a * orders_b)
           AS lift
FROM product_pair
WHERE pair_orders >= 5
