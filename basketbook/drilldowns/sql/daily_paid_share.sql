SELECT date, ratio(100 * paid_orders, orders) AS paid_share
FROM (
    SELECT order_header.date, count(paid.order_id) AS paid_orders, count(*) AS orders
    FROM order_header LEFT JOIN paid USING (order_id)
    GROUP BY 1
)
