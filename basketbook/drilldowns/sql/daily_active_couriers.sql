SELECT time::DATE AS date, count(DISTINCT courier_id) AS couriers FROM courier_actions GROUP BY ALL
