WITH arrival AS (
    SELECT order_id, date_trunc('month', loaded_at)::DATE AS load_month,
           row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS position
    FROM user_actions
),
-- An order's first row pays it, and its second takes it back.
movement AS (
    SELECT load_month, creation_time::DATE AS date, sum(if(position = 1, 1, -1)) AS orders,
           sum(if(position = 1, revenue, -revenue)) AS revenue
    FROM arrival JOIN basket USING (order_id)
    WHERE position <= 2 AND revenue IS NOT NULL AND creation_time IS NOT NULL
    GROUP BY ALL
),
standing AS (
    SELECT load_month, date,
           if(sum(orders) OVER so_far > 0, sum(revenue) OVER so_far, NULL) AS new_revenue
    FROM movement
    WINDOW so_far AS (PARTITION BY date ORDER BY load_month)
)
SELECT load_month, date,
       lag(new_revenue) OVER (PARTITION BY date ORDER BY load_month) AS old_revenue, new_revenue
FROM standing
QUALIFY old_revenue IS DISTINCT FROM new_revenue
