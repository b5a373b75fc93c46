SELECT date, coalesce((SELECT sum(revenue) FROM sale WHERE sale.date = day.date), 0),
       (SELECT count(DISTINCT user_id) FROM visit WHERE visit.date = day.date),
       (SELECT count(DISTINCT user_id) FROM visit WHERE visit.date <= day.date)
FROM active_date AS day ORDER BY date
