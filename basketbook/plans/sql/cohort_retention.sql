SELECT *, ratio(100 * active_users, cohort_users) AS retention
FROM (
    SELECT cohort_week, week_number, count(*) AS cohort_users, count(active.week) AS active_users
    FROM member_week
    LEFT JOIN (SELECT DISTINCT user_id, week FROM visit) AS active USING (user_id, week)
    GROUP BY 1, 2
)
