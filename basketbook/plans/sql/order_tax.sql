SELECT order_id, sum(price) AS revenue, sum(tax) AS tax FROM paid_unit GROUP BY order_id
