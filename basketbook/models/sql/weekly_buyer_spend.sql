SELECT user_id, week, spend FROM buyer_week ORDER BY week
