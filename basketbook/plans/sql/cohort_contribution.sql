SELECT *, ratio(total_margin, cohort_users) AS margin_per_user
FROM (
    SELECT cohort_week, week_number, count(DISTINCT user_id) AS cohort_users,
           coalesce(sum(margin), 0) AS margin,
           sum(coalesce(sum(margin), 0)) OVER (PARTITION BY cohort_week ORDER BY week_number)
               AS total_margin
    FROM member_week
    LEFT JOIN (SELECT *, date_trunc('week', date)::DATE AS week FROM sale_margin)
        USING (user_id, week)
    GROUP BY 1, 2
)
