SELECT date, sum(if(at_close, amount, 0)) AS closing_revenue,
       sum(if(at_last, amount, 0)) AS final_revenue,
       sum(if(at_last AND NOT at_close, amount, 0)) AS gained,
       sum(if(at_close AND NOT at_last, amount, 0)) AS lost,
       count(*) FILTER (at_close <> at_last) AS changed_orders
FROM (
    SELECT order_id, date, coalesce(revenue, 0) AS amount,
           count(*) FILTER (loaded_at <= date + INTERVAL 1 DAY) = 1 AS at_close,
           count(loaded_at) = 1 AS at_last
    FROM order_header LEFT JOIN basket USING (order_id) LEFT JOIN user_actions USING (order_id)
    WHERE date IS NOT NULL
    GROUP BY 1, 2, 3
)
GROUP BY date
