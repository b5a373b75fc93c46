WITH marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY courier_id ORDER BY time) + INTERVAL 120 MINUTES
                  AS follows_a_break
    FROM courier_actions
    WHERE courier_id IS NOT NULL AND loaded_at BETWEEN time AND time + INTERVAL 24 HOURS
)
SELECT courier_id, min(time) AS shift_start, max(time) AS shift_end, count(*) AS actions,
       count(*) FILTER (action = 'deliver_order') AS deliveries
FROM (
    SELECT *, count(*) FILTER (follows_a_break) OVER (PARTITION BY courier_id ORDER BY time)
                  AS breaks
    FROM marked
)
GROUP BY courier_id, breaks
