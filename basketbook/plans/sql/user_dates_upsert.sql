WITH seen AS (
    SELECT *, order_id IS NOT NULL AND NOT bool_or(action IS NOT DISTINCT FROM 'cancel_order')
                  OVER (PARTITION BY build, order_id) AS is_paying
    FROM (
        SELECT 'first' AS build, * FROM user_actions WHERE loaded_at < DATE '2022-10-01'
        UNION ALL
        SELECT 'final', * FROM user_actions
    )
),
summary AS (
    SELECT build, user_id, {
        first_date: min(time)::DATE,
        first_paying_date: (min(time) FILTER (is_paying))::DATE,
        last_date: max(time)::DATE,
        actions: count(*)
    } AS dates
    FROM seen
    WHERE user_id IS NOT NULL
    GROUP BY build, user_id
)
SELECT user_id, unnest(latest.dates),
       CASE WHEN earlier.user_id IS NULL THEN 'inserted'
            WHEN earlier.dates IS DISTINCT FROM latest.dates THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT * FROM summary WHERE build = 'final') AS latest
LEFT JOIN (SELECT * FROM summary WHERE build = 'first') AS earlier USING (user_id)
