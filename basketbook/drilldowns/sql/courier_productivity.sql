SELECT date, ratio(delivered, couriers) AS deliveries_per_courier
FROM (
    SELECT date, sum(deliveries) AS delivered, count(*) AS couriers FROM courier_day GROUP BY date
)
