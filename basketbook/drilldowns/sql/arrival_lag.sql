SELECT time::DATE AS date, loaded_at::DATE AS loaded_on, count(*) AS actions
FROM user_actions
GROUP BY ALL
