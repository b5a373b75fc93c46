SELECT week AS week_start, coalesce(sum(spend), 0) AS revenue,
       coalesce(sum(spend) FILTER (is_first), 0) AS new_revenue,
       coalesce(sum(spend) FILTER (NOT is_first AND before IS NULL), 0) AS returned_revenue,
       coalesce(sum(spend - before) FILTER (spend > before), 0) AS expansion,
       coalesce(sum(before - spend) FILTER (spend < before), 0) AS contraction,
       coalesce(sum(before) FILTER (spend IS NULL), 0) AS lost_revenue
FROM (
    SELECT *, lag(spend) OVER history AS before, row_number() OVER history = 1 AS is_first
    FROM buyer_week
    WINDOW history AS (PARTITION BY user_id ORDER BY week)
)
GROUP BY week
