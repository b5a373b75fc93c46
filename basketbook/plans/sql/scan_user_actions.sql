SELECT user_id, order_id, action, time, loaded_at FROM user_actions
