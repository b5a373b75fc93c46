SELECT courier_id, date, count(*) AS deliveries, list(time ORDER BY time)[5] AS qualified_at,
       if(month(date) = 8, 400.00, 500.00) AS bonus
FROM delivery
GROUP BY courier_id, date
HAVING count(*) >= 5
