SELECT DISTINCT user_id, week FROM visit
