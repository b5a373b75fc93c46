SELECT order_id, user_id, action, time,
       date_sub('second', creation_time, time) AS seconds_after_creation
FROM user_actions JOIN grocery_orders USING (order_id)
