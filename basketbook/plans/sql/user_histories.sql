SELECT done.user_id, count(*), count(paid.order_id), min(done.time)::DATE
FROM user_actions AS done LEFT JOIN paid USING (order_id)
WHERE done.user_id IS NOT NULL GROUP BY 1
