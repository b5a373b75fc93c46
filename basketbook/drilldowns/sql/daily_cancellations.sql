SELECT time::DATE AS date, count(*) FILTER (action = 'cancel_order') AS cancellations
FROM user_actions
GROUP BY ALL
