SELECT order_id, units,
       CASE WHEN units BETWEEN 1 AND 2 THEN 'top_up' WHEN units BETWEEN 3 AND 19 THEN 'regular'
            WHEN units >= 20 THEN 'bulk' END AS size_class
FROM order_header
