WITH event AS (
    SELECT * FROM (
        SELECT order_id, time, loaded_at, if(action = 'cancel_order', 'cancelled', 'placed') AS kind
        FROM user_actions
        UNION ALL
        SELECT order_id, time, loaded_at, 'delivered'
        FROM courier_actions
        WHERE action = 'deliver_order'
    )
    WHERE order_id IS NOT NULL AND loaded_at BETWEEN time AND time + INTERVAL 24 HOURS
),
placed AS (
    SELECT order_id, min(time) AS placed_at FROM event WHERE kind = 'placed' GROUP BY order_id
)
SELECT DISTINCT ON (placed.order_id)
       placed.order_id, placed_at, time AS closed_at, coalesce(kind, 'overdue') AS outcome
FROM placed
LEFT JOIN event ON event.order_id = placed.order_id AND kind <> 'placed'
    AND time BETWEEN placed_at AND placed_at + INTERVAL 60 MINUTES
ORDER BY placed.order_id, time, kind
