SELECT action, count(*) AS actions FROM user_actions GROUP BY action
