WITH span AS (
    SELECT creation_time AS opened, min(time) AS closed
    FROM grocery_orders
    JOIN (
        SELECT order_id, time FROM user_actions WHERE action = 'cancel_order'
        UNION ALL
        SELECT order_id, time FROM courier_actions WHERE action = 'deliver_order'
    ) USING (order_id)
    GROUP BY order_id, creation_time
    HAVING closed > opened
),
piece AS (
    SELECT *, unnest(range(date_trunc('hour', opened), closed, INTERVAL 1 HOUR)) AS hour_start
    FROM span
),
-- The level can peak only at the start of an hour or when an order opens.
probe AS (
    SELECT hour_start, moment, count(*) AS open_orders,
           count(*) FILTER (opened <= moment AND moment < closed) AS level
    FROM (SELECT DISTINCT hour_start, greatest(opened, hour_start) AS moment FROM piece)
    JOIN piece USING (hour_start)
    GROUP BY 1, 2
)
SELECT DISTINCT ON (hour_start) hour_start, open_orders, level AS peak_open, moment AS peak_at
FROM probe
ORDER BY hour_start, level DESC, moment
