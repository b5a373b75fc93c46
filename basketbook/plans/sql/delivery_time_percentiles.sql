SELECT date, paid_orders, delivered_orders,
       waits[(50 * delivered_orders + 99) // 100] AS p50_seconds,
       waits[(90 * delivered_orders + 99) // 100] AS p90_seconds,
       waits[(99 * delivered_orders + 99) // 100] AS p99_seconds
FROM (
    SELECT creation_time::DATE AS date, count(*) AS paid_orders,
           count(*) FILTER (delivered_at >= creation_time) AS delivered_orders,
           list_sort(list(date_sub('second', creation_time, delivered_at))
               FILTER (delivered_at >= creation_time)) AS waits
    FROM grocery_orders SEMI JOIN paid USING (order_id) LEFT JOIN first_delivery USING (order_id)
    WHERE creation_time IS NOT NULL
    GROUP BY 1
)
