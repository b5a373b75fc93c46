SELECT line_id,
       CASE WHEN order_id IS NOT NULL THEN 'ok'
            WHEN line = 'order_id,creation_time,product_ids' THEN 'header'
            ELSE 'rejected' END AS status,
       order_id, creation_time, product_ids
FROM export_lines LEFT JOIN exported_order USING (line_id)
WHERE source_table = 'grocery_orders'
