SELECT order_header.date, sum(revenue) FILTER (paid.order_id IS NOT NULL) AS paid_value,
       sum(revenue) FILTER (paid.order_id IS NULL AND cancelled.order_id IS NOT NULL)
           AS cancelled_value,
       sum(revenue) FILTER (paid.order_id IS NULL AND cancelled.order_id IS NULL)
           AS unexplained_value
FROM order_header
LEFT JOIN basket USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN cancelled USING (order_id)
GROUP BY 1
