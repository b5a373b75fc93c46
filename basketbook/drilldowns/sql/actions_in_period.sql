SELECT * FROM user_actions WHERE time::DATE BETWEEN DATE '2022-08-26' AND DATE '2022-09-08'
