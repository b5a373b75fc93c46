SELECT order_id, unit_number, creation_time::DATE AS date, product_id, name, price, tax,
       paid.order_id IS NOT NULL AS is_paid
FROM unit LEFT JOIN paid USING (order_id)
