SELECT *, ratio(100 * cancelled_orders, placed_orders) AS cancel_rate,
       ratio(100 * lost_value, placed_value) AS lost_share
FROM (
    SELECT isodow(date) AS weekday_number, hour_of_day, count(*) AS placed_orders,
           count(cancelled.order_id) AS cancelled_orders, coalesce(sum(revenue), 0) AS placed_value,
           coalesce(sum(revenue) FILTER (cancelled.order_id IS NOT NULL), 0) AS lost_value
    FROM order_header LEFT JOIN basket USING (order_id) LEFT JOIN cancelled USING (order_id)
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
