SELECT *, delivery_pay + bonus AS total_pay,
       sum(delivery_pay + bonus)
           OVER (PARTITION BY courier_id, date_trunc('month', date) ORDER BY date)
           AS month_to_date_pay
FROM courier_day
