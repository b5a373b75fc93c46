SELECT time::DATE AS date,
       count(DISTINCT user_id) FILTER (action = 'cancel_order') AS cancelling_users,
       count(DISTINCT order_id) FILTER (action = 'cancel_order') AS cancelled_orders
FROM user_actions
GROUP BY ALL
