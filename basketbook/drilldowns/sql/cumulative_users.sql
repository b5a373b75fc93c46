SELECT DISTINCT first_date AS date, count(*) OVER (ORDER BY first_date) AS total_users
FROM first_seen
WHERE user_id IS NOT NULL AND first_date IS NOT NULL
