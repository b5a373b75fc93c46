SELECT *, ratio(100 * orders, all_orders) AS share
FROM (
    SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS orders,
           (SELECT count(*) FROM grocery_orders) AS all_orders
    FROM order_header
    GROUP BY 1
)
