SELECT user_id, first_date AS date FROM first_seen
