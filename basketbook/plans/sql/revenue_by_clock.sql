SELECT *, if(date IS NULL, NULL, sum(by_creation - by_delivery) OVER (ORDER BY date NULLS LAST))
           AS undelivered_balance
FROM (
    SELECT moment::DATE AS date, sum(if(clock = 1, revenue, 0)) AS by_creation,
           sum(if(clock = 2, revenue, 0)) AS by_action,
           sum(if(clock = 3, revenue, 0)) AS by_delivery
    FROM (
        SELECT revenue, unnest([1, 2, 3]) AS clock,
               unnest([creation_time, time, delivered_at]) AS moment
        FROM sale LEFT JOIN first_delivery USING (order_id)
    )
    GROUP BY 1
)
