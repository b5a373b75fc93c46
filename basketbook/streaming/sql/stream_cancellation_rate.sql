SELECT *, ratio(100 * cancellations, actions) AS cancel_share
FROM (
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS actions,
           count(*) FILTER (action = 'cancel_order') AS cancellations
    FROM (
        SELECT action,
               time_bucket(INTERVAL 15 MINUTES, time) - to_minutes(unnest([0, 15, 30, 45]))
                   AS window_start
        FROM user_actions
        WHERE loaded_at BETWEEN time AND time + INTERVAL 24 HOURS
    )
    GROUP BY window_start
)
