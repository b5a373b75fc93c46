SELECT product_id, date, count(order_id)
FROM (SELECT product_id, DATE '2022-10-25' + unnest(range(7))::INT AS date FROM products)
LEFT JOIN paid_unit USING (product_id, date)
GROUP BY ALL
