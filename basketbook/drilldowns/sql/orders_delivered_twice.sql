SELECT order_id, count(order_id) AS deliveries
FROM courier_actions
WHERE action = 'deliver_order'
GROUP BY order_id
HAVING deliveries > 1
