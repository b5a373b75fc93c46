WITH takings AS (
    SELECT date_trunc('hour', time) AS hour_start, sum(revenue) AS revenue FROM sale GROUP BY 1
),
every_hour AS (
    SELECT hour_start, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                   AS hour_start
        FROM takings
    )
    LEFT JOIN takings USING (hour_start)
),
compared AS (
    SELECT present.hour_start, present.revenue,
           sum(past.revenue) - min(past.revenue) - max(past.revenue) AS middle_two
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS back FROM every_hour) AS present
    JOIN every_hour AS past ON past.hour_start = present.hour_start - to_days(back)
    GROUP BY 1, 2
    HAVING count(*) = 4
)
SELECT hour_start, revenue, ratio(middle_two, 2) AS baseline,
       CASE WHEN baseline <= 0 THEN 'no_baseline' WHEN revenue > 2 * baseline THEN 'spike'
            WHEN 2 * revenue < baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM compared
