SELECT * FROM courier_actions
WHERE action = 'deliver_order' AND time::DATE BETWEEN DATE '2022-08-26' AND DATE '2022-09-08'
