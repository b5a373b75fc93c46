SELECT DISTINCT courier_id, order_id, action, time
FROM courier_actions
WHERE loaded_at BETWEEN time AND time + INTERVAL 72 HOURS
