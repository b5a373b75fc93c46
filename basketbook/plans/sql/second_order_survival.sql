WITH buyer AS (
    SELECT list(date ORDER BY date) AS dates, max(max(date)) OVER () AS today
    FROM customer_sale
    GROUP BY user_id
),
waited AS (
    SELECT coalesce(dates[2], today) - dates[1] AS wait_days, len(dates) > 1 AS came_back FROM buyer
)
SELECT *, product(1 - reordered / at_risk) OVER (ORDER BY wait_days) AS still_waiting
FROM (
    SELECT wait_days, (sum(count(*)) OVER (ORDER BY wait_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (came_back) AS reordered, count(*) FILTER (NOT came_back) AS censored
    FROM waited
    GROUP BY wait_days
)
