SELECT user_id, row_number() OVER history AS action_number, order_id, action, time,
       if(count(order_id) OVER (PARTITION BY order_id) = 1, action_number, NULL)
           AS paid_action_number,
       date_sub('second', lag(time) OVER history, time) AS seconds_since_previous
FROM user_actions
WINDOW history AS (PARTITION BY user_id ORDER BY time, order_id, action)
