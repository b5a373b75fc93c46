SELECT *, ratio(total_revenue, cohort_users) AS value_per_user
FROM (
    SELECT cohort_week, week_number, count(DISTINCT user_id) AS cohort_users,
           coalesce(sum(revenue), 0) AS revenue,
           sum(coalesce(sum(revenue), 0)) OVER (PARTITION BY cohort_week ORDER BY week_number)
               AS total_revenue
    FROM member_week LEFT JOIN customer_sale USING (user_id, week)
    GROUP BY 1, 2
)
