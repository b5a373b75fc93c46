SELECT time::DATE AS date, count(*) AS actions, count(user_id) AS with_user_id,
       count(order_id) AS with_order_id, count(action) AS with_action
FROM user_actions
GROUP BY ALL
