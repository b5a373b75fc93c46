SELECT user_id, NOT bool_or(date BETWEEN '2022-10-04' AND '2022-10-31')
FROM visit GROUP BY user_id HAVING min(date) < '2022-10-04'
