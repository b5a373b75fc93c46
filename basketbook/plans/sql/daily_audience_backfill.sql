SELECT *, true AS backfilled
FROM audience_day
WHERE date BETWEEN DATE '2022-08-26' AND DATE '2022-09-08'
UNION ALL
SELECT time::DATE, sum(revenue) FILTER (is_paid), count(DISTINCT user_id),
       count(DISTINCT user_id) FILTER (is_paid), count(*) FILTER (is_paid), false
FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) = 1 AS is_paid
    FROM user_actions
    WHERE loaded_at < DATE '2022-09-09'
)
JOIN basket USING (order_id)
WHERE time::DATE NOT BETWEEN DATE '2022-08-26' AND DATE '2022-09-08'
GROUP BY 1
