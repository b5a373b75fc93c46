SELECT deliveries, count(*) AS courier_days FROM courier_day GROUP BY deliveries
